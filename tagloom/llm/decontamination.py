"""Benchmark passages inside documents, also when slightly changed.

Every benchmark item has a SimHash fingerprint of its shingles.  A document is
read through windows as long as the items, whose fingerprints are looked up in
an index of blocks: two fingerprints that differ in at most RADIUS bits differ
in at most two bits of some block, and each item is filed under all such
blocks.  What the index returns is compared shingle by shingle.

An item too short for a shingle is one run of its words.  Its size is then
below zero, the words that it lacks, and documents are read in such runs too.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm.texts import SHINGLE_WORDS, hash_words, map_texts, mix, shingle_hashes, split_words
from tagloom.session import cut_lineage
from tagloom.sources.tables import read_table

PERCENT = 75         # least weighted similarity of a window and an item
# Over 8 blocks of 8 bits, 23 changed bits leave a block with two at most.  At
# similarity 0.75 the fingerprints differ in 11 of 64 bits, give or take 3.
BLOCKS, FLIPS, RADIUS = 8, 2, 23
GATE = 1 << 24       # bits of the gate: 2 MB, whatever the benchmark's size


def text_words(text: str) -> np.ndarray:
    """Hashes of the words in order, letters of any script lower-cased."""
    return hash_words(split_words(text.lower()))


def _votes(shingles: np.ndarray) -> np.ndarray:
    """One row of 64 votes, +1 or -1, per shingle."""
    bits = np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1)
    return bits.astype(np.int32) * 2 - 1


def _fingerprints(sums: np.ndarray) -> np.ndarray:
    return np.packbits(sums > 0, axis=1).view(np.int64).ravel()


def _gate_places(shingles: np.ndarray, size: int) -> np.ndarray:
    """Where a shingle of an item of ``size`` shingles stands in the gate; with
    size 0, where it stands for items of any size."""
    return (mix(shingles + np.int64(size).view(np.uint64)) >> np.uint64(40)).astype(np.int64)


def index_items(benchmark: DataFrame, item: str = "item_id", text: str = "text") -> DataFrame:
    """(item, size, fingerprint, shingles, gate) of every item with a word."""

    def of(t: str) -> tuple:
        words = text_words(t)
        if not len(words):
            return 0, 0, [], []
        s = shingle_hashes(words)
        size = len(s) if len(words) >= SHINGLE_WORDS else len(words) - SHINGLE_WORDS
        return size, int(_fingerprints(_votes(s).sum(axis=0)[None])[0]), s.view(np.int64), np.concatenate((_gate_places(s, 0), _gate_places(s, size)))

    rows = benchmark.select(F.col(item).alias("item"), F.col(text).alias("text"))
    return map_texts(rows, "text", lambda: of, "size int, fingerprint bigint, shingles array<bigint>, gate array<bigint>",
                     ["item"]).select("item", "result.*").filter("size != 0")


def read_gate(items: DataFrame) -> np.ndarray:
    """Which places are taken, as bits; built by Spark, so only they travel."""
    place = items.select(F.explode("gate").alias("at")).select((F.col("at") + 1).alias("place"))
    parts = place.groupBy(F.bitmap_bucket_number("place").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect()
    gate = np.zeros(GATE // 8, np.uint8)
    for part, bits in parts:
        gate[(part - 1) * len(bits):part * len(bits)] = np.frombuffer(bits, np.uint8)
    return gate


def window_finder(sizes: list[int], gate: np.ndarray) -> Callable[[str], tuple]:
    """A function of a text: the windows that can be similar to an item.

    A window is similar to an item of its size only if at least PERCENT of its
    shingles are that item's.  So windows with fewer shingles known from items
    of this size need no fingerprint.
    """
    taken = np.unpackbits(gate, bitorder="little").astype(bool)
    short, sizes = [s for s in sizes if s < 0], [s for s in sizes if s > 0]
    fewest = max(1, -(-min(sizes, default=1) * PERCENT // 100))

    def find_short(words: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        for size in short:
            if len(words) >= size + SHINGLE_WORDS:
                runs, first = np.unique(shingle_hashes(words, size + SHINGLE_WORDS), return_index=True)
                for i in np.flatnonzero(taken[_gate_places(runs, size)]):
                    yield int(first[i]), size, runs[i:i + 1]

    def find_long(words: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        shingles = shingle_hashes(words)
        n = len(shingles)
        if np.count_nonzero(taken[_gate_places(shingles, 0)]) < fewest:
            return
        for size in sizes:
            length, least = min(size, n), -(-size * PERCENT // 100)
            if length < least:
                continue
            known = taken[_gate_places(shingles, size)]
            if np.count_nonzero(known) < least:
                continue
            total = np.concatenate(([0], np.cumsum(known)))
            for i in np.nonzero(total[length:] - total[:-length] >= least)[0]:
                yield int(i), size, shingles[i:i + length]

    def find(text: str) -> tuple:
        words = text_words(text)
        found = [*find_short(words), *find_long(words)]
        if not found:
            return [], [], [], []
        start, size, windows = zip(*found)
        prints = np.concatenate([
            _fingerprints(np.stack([_votes(w).sum(axis=0) for w in windows[at:at + 256]]))
            for at in range(0, len(windows), 256)])
        return start, size, prints, [w.view(np.int64) for w in windows]

    return find


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
               item: str = "item_id", item_text: str = "text") -> DataFrame:
    """(key, item, start_word, n_words, similarity): the best window of each
    document for each item that it is similar to.

    Texts and items without words match nothing, and neither do rows without
    a key.  Equal items are all reported.
    """
    items = cut_lineage(index_items(benchmark, item, item_text))
    sizes = sorted(r[0] for r in items.select("size").distinct().collect())
    gate = read_gate(items)

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).filter("key is not null")
    found = map_texts(rows, "text", lambda: window_finder(sizes, gate),
                      "start array<int>, size array<int>, fingerprint array<bigint>, shingles array<array<bigint>>", ["key"])
    windows = cut_lineage(found.select("key", F.explode(
        F.arrays_zip("result.start", "result.size", "result.fingerprint", "result.shingles")).alias("w"))
        .select("key", "w.*"))

    flips = [sum(1 << b for b in some) for n in range(FLIPS + 1) for some in combinations(range(8), n)]
    block = F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))).alias("block")

    def value(fingerprint):
        return F.expr(f"shiftrightunsigned({fingerprint}, 8 * block) & 255")

    filed = (items.select("item", "size", F.col("fingerprint").alias("item_print"), block)
             .withColumn("flip", F.explode(F.array(*map(F.lit, flips))))
             .select("item", "size", "item_print", "block", value("item_print").bitwiseXOR(F.col("flip")).alias("value")))
    asked = windows.select("key", "start", "size", "fingerprint", block).withColumn("value", value("fingerprint"))
    near = (asked.join(filed, ["size", "block", "value"])
            .filter(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_print"))) <= RADIUS)
            .select("key", "start", "size", "item").distinct())
    pairs = (near.join(windows.select("key", "start", "size", "shingles"), ["key", "start", "size"])
             .join(items.select("item", F.col("shingles").alias("item_shingles")), "item")
             .select("key", "item", "start", "shingles", "item_shingles", "size"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similarity = []
            for a, b in zip(batch.column(3).to_pylist(), batch.column(4).to_pylist()):
                _, where = np.unique(np.array(a + b), return_inverse=True)
                ours, theirs = (np.bincount(x, minlength=where.max() + 1) for x in (where[:len(a)], where[len(a):]))
                similarity.append(float(np.minimum(ours, theirs).sum() / np.maximum(ours, theirs).sum()))
            words = pa.array([len(a) - 1 + SHINGLE_WORDS + min(0, size) for a, size in zip(batch.column(3), batch.column(5).to_pylist())], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], words, pa.array(similarity, pa.float64())],
                                             names=["key", "item", "start", "n", "similarity"])

    kinds = dict(pairs.dtypes)
    schema = f"key {kinds['key']}, item {kinds['item']}, start int, n int, similarity double"
    leaks = pairs.mapInArrow(compare, schema).filter(F.col("similarity") * 100 >= PERCENT)
    best = F.max(F.struct("similarity", (-F.col("start")).alias("start"), "n"))
    return leaks.groupBy("key", "item").agg(best.alias("best")).select(
        F.col("key").alias(key), F.col("item").alias("item_id"), (-F.col("best.start")).alias("start_word"),
        F.col("best.n").alias("n_words"), "best.similarity")


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the place of each."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
