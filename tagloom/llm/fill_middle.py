"""Fill-in-the-middle training texts.

A text is cut in two places, and its middle moved behind the rest, so that a
model learns to write what belongs between.  Cuts fall between words.  Places
are found in the bytes of a text; an index of its multibyte characters alone
turns them into code points, and all between those is plain arithmetic.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm.texts import map_texts
from tagloom.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 42
CUT_PERCENT = 50     # texts that are rearranged
SUFFIX_FIRST = 80    # of these, the percentage whose suffix comes first


class CharacterIndex:
    """Code points and byte offsets of a UTF-8 text, turned into each other.

    Kept are the places of multibyte characters and the bytes that they have
    beyond one.  An ASCII text has an empty index.
    """

    def __init__(self, data: np.ndarray):
        self.byte = np.flatnonzero(data >= 0xC0)
        lead = data[self.byte]
        self.excess = np.concatenate(([0], np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0))))
        self.point = self.byte - self.excess[:-1]

    def to_points(self, byte):
        """Code points before each byte offset (at the start of a character)."""
        return byte - self.excess[np.searchsorted(self.byte, byte)]

    def to_bytes(self, point):
        """Byte offset of each code point."""
        return point + self.excess[np.searchsorted(self.point, point)]


def unit_ends(data: np.ndarray) -> np.ndarray:
    """Where each unit ends, in bytes: a word with the blanks before it, or the
    blanks at the end of the text."""
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    ends = np.flatnonzero(~blank & np.append(blank[1:], True)) + 1
    return np.append(ends, len(data)) if len(data) and blank[-1] else ends


def draws(key, seed: int = SEED) -> list[int]:
    """Four numbers below 2**32 that depend on seed and key alone."""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    return [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]


def rearrange(text: bytes, key, seed: int = SEED, percent: int = CUT_PERCENT,
              suffix_first: int = SUFFIX_FIRST) -> tuple[bytes, str, int, int | None, int | None]:
    """(new text, form, units, code points of prefix and of middle)."""
    data = np.frombuffer(text, np.uint8)
    ends = unit_ends(data)
    one, two, whether, order = draws(key, seed)
    markers = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
    if not text or any(m in text for m in markers) or whether % 100 >= percent:
        return text, "plain", len(ends), None, None
    cuts = np.append(0, ends)[sorted((one % (len(ends) + 1), two % (len(ends) + 1)))]
    first, second = cuts.tolist()
    a, b = CharacterIndex(data).to_points(cuts).tolist()
    p, s, m = markers
    before, middle, after = text[:first], text[first:second], text[second:]
    if order % 100 < suffix_first:
        return b"".join((s, after, p, before, m, middle)), "spm", len(ends), a, b - a
    return b"".join((p, before, s, after, m, middle)), "psm", len(ends), a, b - a


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", keep: list[str] | None = None,
                   result: str = "result", **options: int) -> DataFrame:
    """``keep`` (default: all columns) and a struct ``result`` per row: the
    rearranged ``text``, its ``form`` (plain, psm or spm), the number ``n`` of
    units, and ``prefix_chars`` and ``middle_chars`` (null if plain).

    Null and empty texts are plain and give an empty text, as do texts that
    hold a marker give themselves.  Rows with equal keys are cut by the same
    draws, and a null key draws like an empty one.
    """
    keep = docs.columns if keep is None else keep
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in keep)).alias("kept"), F.struct(
        F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("binary").alias("text")).alias("row"))

    def of(row: dict) -> tuple:
        return rearrange(row["text"] or b"", row["key"], **options)

    found = map_texts(rows, "row", lambda: of, "text binary, form string, n bigint, prefix_chars bigint, middle_chars bigint",
                      ["kept"], "found")
    return found.select("kept.*", F.struct(F.col("found.text").cast("string").alias("text"), *(
        f"found.{c}" for c in ("form", "n", "prefix_chars", "middle_chars"))).alias(result))


def restore(text: Column, form: Column) -> Column:
    """The text that was rearranged, from the new text and its form."""
    parts = F.split(text, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)

    def joined(*order: int) -> Column:
        return F.concat(*(F.get(parts, F.lit(i)) for i in order))

    return F.when(form == "psm", joined(1, 3, 2)).when(form == "spm", joined(2, 3, 1)).otherwise(text)


def document_middles(spark: SparkSession, folder: str) -> DataFrame:
    """How every document was rearranged, with digests of the new text and of
    the text restored from it, by which a copy elsewhere can be compared."""
    made = fill_in_middle(read_table(spark, folder, "documents"), keep=["doc_id"])
    text, form = F.col("result.text"), F.col("result.form")
    return made.select("doc_id", "result.n", "result.form", "result.prefix_chars", "result.middle_chars",
                       F.sha2(text, 256).alias("output_sha256"), F.sha2(restore(text, form), 256).alias("restored_sha256"))
