"""Near-duplicate documents by circulant MinHash.

A signature needs many random orders of all possible shingles.  Here two
permutations give all of them: the first scatters the shingles, and the second,
shifted by k places around a circle, is the k-th order.  Documents that agree
in a whole band of their signatures are compared, and linked if the Jaccard
similarity of their full shingle sets is high enough.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagloom.operators.components import connected_components
from tagloom.llm.texts import hash_words, lower_ascii, map_texts, mix, shingle_hashes
from tagloom.session import cut_lineage
from tagloom.sources.tables import read_table

PERCENT = 75         # least similarity of linked documents
# At similarity 0.75 a pair misses all 64 bands of 6 with a chance of 4 in a million.
BANDS, ROWS = 64, 6
COORDINATES = BANDS * ROWS
CIRCLE = 1 << 20     # places that shingles are scattered over
# The four lowest bits of each coordinate estimate a similarity.  Two sets of
# similarity 0.75 differ in 90 of the 384 coordinates, give or take 8.3; more
# than 127 differences are 4.5 deviations away, as unlikely as a missed band.
PLANES, MOST_DIFFERENT = 4, 127
OWN_WORDS = 8        # 64-bit words of the bitmaps of what a document doesn't share with a centre
CENTRES = 4          # centres of buckets that a document is compared with at first


def shingle_set(text: str) -> np.ndarray:
    """Hashes of the distinct shingles, in order; empty without words."""
    return np.unique(shingle_hashes(hash_words(lower_ascii(text).split())))


def signer(seed: int = 1) -> Callable[[np.ndarray], np.ndarray]:
    """A function of a shingle set: its COORDINATES minima.

    The set's places are read in slices, so memory does not grow with it.
    """
    order = np.random.default_rng(seed).permutation(CIRCLE).astype(np.int32)
    around = np.lib.stride_tricks.sliding_window_view(np.append(order, order[:COORDINATES - 1]), COORDINATES)

    def sign(shingles: np.ndarray) -> np.ndarray:
        places = (mix(shingles) * np.uint64(2 * seed + 1) % np.uint64(CIRCLE)).astype(np.int64)
        least = np.full(COORDINATES, CIRCLE, np.int32)
        for at in range(0, len(places), 1024):
            np.minimum(least, around[places[at:at + 1024]].min(axis=0), out=least)
        return least

    return sign


def signatures(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(key, n_shingles, content, bands, bits) of each whole text.  ``content``
    is equal for equal sets only, and null for an empty one."""

    def make():
        sign = signer()
        number = np.arange(BANDS, dtype=np.uint64)

        def of(t: str) -> tuple:
            shingles = shingle_set(t)
            if not len(shingles):
                return 0, None, [], []
            least = sign(shingles)
            bands = number
            for column in least.reshape(BANDS, ROWS).T.astype(np.uint64):
                bands = mix(bands * np.uint64(31) + column)
            return (len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), bands.view(np.int64),
                    np.packbits(least >> np.arange(PLANES)[:, None] & 1).view(np.int64))

        return of

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return map_texts(rows, "text", make, "n_shingles bigint, content binary, bands array<bigint>, bits array<bigint>",
                     ["key"]).select("key", "result.*")


def own_bits(shingles: np.ndarray) -> np.ndarray:
    """A bitmap of shingles: each sets one of its bits."""
    places = np.zeros(64 * OWN_WORDS, np.uint8)
    places[shingles % np.uint64(len(places))] = 1
    return np.packbits(places).view(np.int64)


def compare_pairs(pairs: DataFrame, texts: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``pairs``, which begin with the keys a and b, and over the full shingle
    sets: whether they are ``linked``, how many shingles b has (``size``) and
    shares with a (``both``), and a bitmap of those that it has alone (``own``)."""
    schema = T.StructType([*pairs.schema, *T.StructType.fromDDL("linked boolean, size bigint, both bigint, own array<bigint>")])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, first = None, np.empty(0)
        for batch in batches:
            rows = []
            for t, u in zip(*batch.columns[-2:]):
                t = t.as_py()
                if t != last:
                    last, first = t, shingle_set(t)
                second = shingle_set(u.as_py())
                own = np.setdiff1d(second, first, assume_unique=True)
                both = len(second) - len(own)
                rows.append((100 * both >= percent * (len(first) + len(own)), len(second), both, own_bits(own)))
            kinds = pa.bool_(), pa.int64(), pa.int64(), pa.list_(pa.int64())
            found = [pa.array(list(c), k) for c, k in zip(zip(*rows), kinds)] if rows else [pa.array([], k) for k in kinds]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], *found], names=names)

    with_texts = (pairs.join(texts.select(F.col("key").alias("b"), F.col("text").alias("text_b")), "b")
                  .join(texts.select(F.col("key").alias("a"), F.col("text").alias("text_a")), "a")
                  .select(*pairs.columns, "text_a", "text_b"))
    return with_texts.mapInArrow(run, schema)


def _near(x: str, y: str) -> Column:
    """Whether two signatures' bits leave the similarity possible."""
    words = COORDINATES // 64

    def differ(i: int) -> Column:
        planes = [F.get(x, F.lit(p * words + i)).bitwiseXOR(F.get(y, F.lit(p * words + i))) for p in range(PLANES)]
        return F.bit_count(reduce(Column.bitwiseOR, planes))

    return sum(map(differ, range(words))) <= MOST_DIFFERENT


def _may_share(x: str, y: str, percent: int) -> Column:
    """Whether two sets can be similar enough, by what they share with one centre.

    Two sets share at most what each shares with the centre, and beyond that
    the bits that both set, and as many shingles as one of them has set no bit
    of their own for.
    """
    x, y = F.col(x), F.col(y)

    def spare(home: Column) -> Column:
        return home["size"] - home["both"] - sum(F.bit_count(home["own"][i]) for i in range(OWN_WORDS))

    common = sum(F.bit_count(x["own"][i].bitwiseAND(y["own"][i])) for i in range(OWN_WORDS))
    most = F.least(x["both"], y["both"]) + common + F.least(spare(x), spare(y))
    possible = (100 + percent) * most >= percent * (x["size"] + y["size"])
    return F.when(x["centre"] == y["centre"], possible).otherwise(True)


def link_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                         percent: int = PERCENT) -> DataFrame:
    """(key, n_shingles, component_id, kept) for every row.

    Equal shingle sets count as one document from the start.  Then a bucket,
    the documents that agree in one band, is linked in two steps that together
    compare all pairs that matter, but never list all pairs of a group:

    1. every document is compared with the centres of its buckets, those that
       it shares most buckets with.  The centre of a bucket is the member whose
       other buckets are fullest: the likely origin of a group of copies;
    2. where a bucket still holds several components, the documents outside
       its largest one are compared with those of other components.

    A text without words is linked with nothing.  A row without a key can be a
    copy of another, but no other is named after it.
    """
    signed = cut_lineage(signatures(docs, key, text))
    sets = signed.filter("content is not null").groupBy("content").agg(F.min("key").alias("node"))
    sets = cut_lineage(sets.filter("node is not null"))
    nodes = signed.join(sets, (signed["key"] == sets["node"]) & (signed["content"] == sets["content"])).select(
        "node", "bands", "bits").dropDuplicates(["node"])
    rows = nodes.select("node", F.explode("bands").alias("band"))
    buckets = rows.groupBy("band").agg(F.count("*").alias("size")).filter("size > 1")
    members = cut_lineage(rows.join(buckets, "band"))
    bits = cut_lineage(nodes.join(members.select("node").distinct(), "node", "left_semi").select("node", "bits"))
    texts = cut_lineage(docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
                        .join(bits.select(F.col("node").alias("key")), "key", "left_semi").dropDuplicates(["key"]))

    weights = members.groupBy("node").agg(F.sum("size").alias("weight"))
    centres = members.join(weights, "node").groupBy("band").agg(F.max(F.struct("weight", "node")).alias("centre"))
    shared = (members.join(centres, "band").select("node", F.col("centre.node").alias("centre"), "centre.weight")
              .filter("centre <> node").groupBy("node", "centre", "weight").count())
    closest = F.slice(F.sort_array(F.collect_list(F.struct("count", "centre", "weight")), asc=False), 1, CENTRES)
    tried = (shared.groupBy(F.col("node").alias("b")).agg(closest.alias("centres"))
             .select("b", F.explode("centres").alias("c")).select("b", F.col("c.centre").alias("a"), "c.weight"))
    tried = (tried.join(bits.select(F.col("node").alias("a"), F.col("bits").alias("bits_a")), "a")
                  .join(bits.select(F.col("node").alias("b"), F.col("bits").alias("bits_b")), "b")
                  .filter(_near("bits_a", "bits_b")).select("a", "b", "weight"))
    compared = cut_lineage(compare_pairs(tried, texts, percent))
    links = compared.filter("linked").select("a", "b")
    names = connected_components(links)

    named = members.join(names, "node", "left").select(
        "band", "node", F.coalesce("component", "node").alias("component"))
    sizes = named.groupBy("band", "component").count()
    largest = sizes.groupBy("band").agg(F.max_by("component", "count").alias("largest"), F.count("*").alias("n"))
    # The weightiest centre is the same for most documents of a group.
    homes = compared.groupBy(F.col("b").alias("node")).agg(F.max_by(
        F.struct(F.col("a").alias("centre"), "size", "both", "own"), F.struct("weight", "a")).alias("home"))
    split = cut_lineage(named.join(largest.filter("n > 1").select("band", "largest"), "band")
                        .join(bits, "node").join(homes, "node", "left"))
    outside = split.filter("component <> largest").select(
        "band", F.col("node").alias("a"), F.col("component").alias("component_a"), F.col("bits").alias("bits_a"),
        F.col("home").alias("home_a"))
    rest = (outside.join(split.withColumnRenamed("node", "b"), "band")
            .filter((F.col("component_a") != F.col("component")) & _near("bits_a", "bits") & _may_share("home_a", "home", percent))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    more = cut_lineage(compare_pairs(rest, texts, percent).filter("linked").select("a", "b"))
    if not more.isEmpty():
        names = connected_components(links.union(more))

    found = signed.select("key", "n_shingles", "content").join(sets, "content", "left").join(names, "node", "left")
    component = F.coalesce("component", "node", "key")
    return found.select(F.col("key").alias(key), "n_shingles", component.alias("component_id"),
                        component.eqNullSafe(F.col("key")).alias("kept"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Component of near-duplicates of every document; its smallest id is kept."""
    return link_near_duplicates(read_table(spark, folder, "documents"))
