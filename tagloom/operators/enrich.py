"""Enrichment from keyed dimensions.

Each dimension is a (table, key expression on the fact, key column of the
table, columns to add) spec, with one row per key; the fact keeps every row
(left joins), and a missing or null key gives nulls.  Dimensions carry no
broadcast hint: Spark broadcasts one when its size estimate is under the
threshold.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Dimension:
    table: DataFrame
    fact_key: Column
    dim_key: str
    columns: Sequence[tuple[str, str]]  # (dimension column, output name)


def enrich(fact: DataFrame, dims: Sequence[Dimension]) -> DataFrame:
    out = fact
    for i, d in enumerate(dims):
        k = f"__dim{i}_key"
        right = d.table.select(F.col(d.dim_key).alias(k),
                               *[F.col(src).alias(dst) for src, dst in d.columns])
        out = out.join(right, d.fact_key == F.col(k), "left").drop(k)
    return out
