"""Per-group Bloom-filter de-duplication as aggregations."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bloom_parameters(expected: int, fp_rate: float) -> tuple[int, int]:
    """Bits ``m = -n ln p / (ln 2)^2`` and probes ``max(1, round(m / n ln 2))``."""
    m = math.ceil(-expected * math.log(fp_rate) / (math.log(2) ** 2))
    k = max(1, round(m / expected * math.log(2)))
    return m, k


def bloom_dedupe(
    keys: DataFrame,
    group: str,
    key: str,
    order: str,
    expected: int = 100_000,
    fp_rate: float = 0.01,
) -> DataFrame:
    """``group, order`` of the keys a per-group Bloom filter lets through,
    taken in ``order`` order.

    ``order`` is a number that identifies the key within the group (a key
    may repeat: repeats share their probes and order, so they change no
    minimum, and need no de-duplication first).  A key is dropped when every probe bit was already set.
    A dropped key's bits are all set already, so the bits present before key
    *i* are exactly the probes of the keys before *i*, dropped or not.  Hence
    key *i* passes iff one of its probe positions is first reached by key *i*
    itself: the passing keys are those holding the smallest ``order`` of some
    (group, position).  Hash aggregations (partial on the map side) replace
    the sequential scan, so a hot group is spread over many tasks.

    Probe positions use double hashing of two independent hashes of the key.
    """
    m, k = bloom_parameters(expected, fp_rate)
    h1 = F.pmod(F.xxhash64(F.col(key)), F.lit(m))
    h2 = F.pmod(F.hash(F.col(key)), F.lit(m))
    probes = keys.select(
        group, order,
        F.explode(F.array_distinct(F.transform(
            F.sequence(F.lit(0), F.lit(k - 1)),
            lambda j: F.pmod(h1 + j.cast("bigint") * h2, F.lit(m)),
        ))).alias("__pos"),
    )
    first = probes.groupBy(group, "__pos").agg(F.min(order).alias(order))
    return first.select(group, order).distinct()
