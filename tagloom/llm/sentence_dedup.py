"""Sentences repeated across a corpus, removed except where they stand first.

A span is a run of consecutive sentences, the shortest from a given sentence on
that has ``SPAN_WORDS`` words.  Every span of every document is hashed and
looked up among those of all documents.  The first place of a repeated span
keeps it; everywhere else the sentences that it covers go.
"""

from __future__ import annotations

import re

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm.texts import SPACES, lower_ascii, map_texts, mix
from tagloom.session import cut_lineage
from tagloom.sources.tables import read_table

SPAN_WORDS = 20      # a repeated passage is found from its first whole sentences with so many words

_BREAK = re.compile(f"(?:(?<=[.!?])[{SPACES}]|\n)[{SPACES}]*")
_STEP = 0x9E3779B97F4A7C15


def sentences(text: str) -> list[str]:
    """The sentences with the blanks after them; together they are the text."""
    ends = [m.end() for m in _BREAK.finditer(text)]
    if not ends or ends[-1] < len(text):
        ends.append(len(text))
    return [text[a:b] for a, b in zip([0, *ends], ends)]


def span_ends(words: list[list[bytes]]) -> np.ndarray:
    """For each sentence, the end of the span that begins with it, as a number
    of sentences; spans that the text is too short for are left out."""
    total = np.cumsum([0, *map(len, words)])
    ends = np.searchsorted(total, total[:-1] + SPAN_WORDS)
    return ends[ends <= len(words)]


def span_hashes(words: list[list[bytes]]) -> np.ndarray:
    """A hash for every span, equal for equal sentences wherever they stand."""
    ends = span_ends(words)
    # Sentence k weighs STEP ** k in a running sum; dividing by the weight of
    # a span's first sentence makes the hash independent of its place.
    step, back = (np.full(len(words), s, np.uint64) for s in (_STEP, pow(_STEP, -1, 1 << 64)))
    step[0] = back[0] = 1
    each = np.fromiter((xxhash.xxh3_64_intdigest(b" ".join(w)) for w in words), np.uint64, len(words))
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(each) * np.cumprod(step), dtype=np.uint64)))
    starts = np.arange(len(ends))
    return mix((total[ends] - total[starts]) * np.cumprod(back)[starts] + (ends - starts).astype(np.uint64))


def find_spans(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each different span begins, its hash, and where it begins again."""
    hashes = span_hashes([s.split() for s in map(lower_ascii, sentences(text))])
    found, first = np.unique(hashes, return_index=True)
    return first, found.view(np.int64), np.delete(np.arange(len(hashes)), first)


def without(text: str, places: np.ndarray) -> tuple[str, int, int]:
    """The text without the spans that begin at ``places``, its number of
    sentences, and how many of them went."""
    parts = sentences(text)
    change = np.zeros(len(parts) + 1, np.int64)
    np.add.at(change, places, 1)
    np.add.at(change, span_ends([p.encode("utf-8", "surrogatepass").split() for p in parts])[places], -1)
    gone = np.cumsum(change)[:-1] > 0
    return "".join(p for p, g in zip(parts, gone) if not g), len(parts), int(gone.sum())


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, text, n_sentences, n_removed) of every row.

    The first place of a span is that with the smallest key, then the smallest
    position.  Sentences that a repeated passage covers in part stay, as do
    those beyond its last whole span.  A null text stays null, and a row
    without a key stays whole and removes nothing elsewhere.  Rows with equal
    keys are parts of one document and remove nothing from each other.
    """
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"), F.xxhash64(f"`{text}`").alias("content"))
    found = cut_lineage(map_texts(rows.filter("key is not null"), "text", lambda: find_spans,
                                  "place array<int>, span array<bigint>, again array<int>", ["key", "content"])
                        .select("key", "content", "result.*").filter("size(place) > 0"))
    spans = found.select("key", "content", F.explode(F.arrays_zip("place", "span")).alias("s")).select("key", "content", "s.*")
    # Written first, so that the join can split a span that very many texts share.
    first = cut_lineage(spans.groupBy("span").agg(F.min("key").alias("first"), F.max("key").alias("last"))
                        .filter("first < last").select("span", "first"))
    repeats = (spans.join(first, "span").filter("key != first").select("key", "content", "place")
               .union(found.select("key", "content", F.explode("again")))
               .groupBy("key", "content").agg(F.collect_set("place").alias("places")))

    def clean(row: dict) -> tuple:
        if row["text"] is None:
            return None, 0, 0
        if not row["places"]:
            return row["text"], len(sentences(row["text"])), 0
        return without(row["text"], np.array(row["places"]))

    whole = rows.join(repeats, ["key", "content"], "left").select("key", F.struct("text", "places").alias("row"))
    return map_texts(whole, "row", lambda: clean, "text string, n_sentences bigint, n_removed bigint", ["key"]).select(
        F.col("key").alias(key), "result.*")


def document_repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the sentences that an earlier one has."""
    return remove_repeats(read_table(spark, folder, "documents"))
