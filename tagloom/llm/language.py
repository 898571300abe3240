"""Language of a text by rank-order profiles of its most frequent n-grams.

A profile lists the most frequent n-grams of a language in order.  A text's own
list is compared with each profile: every n-gram adds the distance between its
two ranks, or the length of the profile if it is missing there.  The language
with the smallest sum wins.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

import numpy as np
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagloom.llm.texts import map_texts
from tagloom.sources.tables import read_table

RANKS = 300          # n-grams in a profile and in a text's own list
LONGEST = 3          # letters in an n-gram, the blanks around a word included
SAMPLE = 500         # texts of a language that its profile is learned from, about
UNKNOWN = "und"

_LETTERS = regex.compile(r"\p{L}+")
_SEEN_WORDS, _SEEN_GRAMS = 150_000, 400_000


def gram_counter() -> Callable[[str], tuple[np.ndarray, np.ndarray]]:
    """A function of a text: hashes and counts of its n-grams.

    N-grams are taken word by word, each word once with its count, so a text
    costs as much as its distinct words.  The tables of words and n-grams seen
    before only save time; they start anew when they are full.
    """
    words_seen: dict[str, np.ndarray] = {}
    numbers: dict[str, int] = {}
    hashes = np.zeros(_SEEN_GRAMS, np.int64)

    def number(gram: str) -> int:
        n = numbers[gram] = len(numbers)
        hashes[n] = xxhash.xxh3_64_intdigest(gram) - (1 << 63)
        return n

    def grams(word: str) -> np.ndarray:
        w = f" {word} "
        found = [w[i:i + n] for n in range(1, LONGEST + 1) for i in range(n == 1, len(w) - n + (n > 1))]
        return np.array([numbers[g] if g in numbers else number(g) for g in found], np.int32)

    def count(text: str) -> tuple[np.ndarray, np.ndarray]:
        words = Counter(_LETTERS.findall(text.lower()))
        if not words:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        if len(words_seen) > _SEEN_WORDS or len(numbers) + 3 * len(text) + 6 * len(words) > len(hashes):
            words_seen.clear()
            numbers.clear()
            if 3 * len(text) + 6 * len(words) > len(hashes):
                hashes.resize(3 * len(text) + 6 * len(words), refcheck=False)
        parts = []
        for w in words:
            if w not in words_seen:
                words_seen[w] = grams(w)
            parts.append(words_seen[w])
        times = np.repeat(np.fromiter(words.values(), np.float64, len(words)), np.fromiter(map(len, parts), np.int64, len(parts)))
        counts = np.bincount(np.concatenate(parts), times, len(numbers))
        here = np.flatnonzero(counts)
        return hashes[here], counts[here].astype(np.int64)

    return count


def top_grams(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The most frequent n-grams, most frequent first, ties by hash."""
    if len(keys) > RANKS:
        frequent = counts >= np.partition(counts, -RANKS)[-RANKS]
        keys, counts = keys[frequent], counts[frequent]
    return keys[np.lexsort((keys, -counts))][:RANKS]


def learn_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang",
                   key: str = "doc_id", sample: int = SAMPLE) -> dict[str, list[int]]:
    """The profile of each non-null value of ``lang``.

    About ``sample`` texts of each language are read, chosen by a hash of
    ``key``.  Tasks count their n-grams and Spark adds them up; the driver
    receives the ranks alone.
    """
    rows = labelled.filter(F.col(lang).isNotNull() & F.col(text).isNotNull())
    sizes = {r[0]: r[1] for r in rows.groupBy(lang).count().collect()}
    if not sizes:
        return {}
    share = F.create_map(*(F.lit(x) for name, n in sizes.items() for x in (name, min(1.0, sample / n))))
    chosen = rows.filter(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < share[F.col(lang)] * (1 << 20))

    def make():
        count = gram_counter()
        return lambda t: count(t)

    counted = map_texts(chosen.select(F.col(lang).alias("lang"), F.col(text).alias("text")), "text",
                        make, "grams array<bigint>, counts array<bigint>", ["lang"])
    totals = (counted.select("lang", F.explode(F.arrays_zip("result.grams", "result.counts")).alias("g"))
              .groupBy("lang", F.col("g.grams").alias("gram")).agg(F.sum("g.counts").alias("n")))
    first = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    ranked = totals.withColumn("rank", F.row_number().over(first)).filter(F.col("rank") <= RANKS)
    profiles: dict[str, list[int]] = {name: [] for name in sizes}
    for r in sorted(ranked.collect(), key=lambda r: r["rank"]):
        profiles[r["lang"]].append(r["gram"])
    return {name: grams for name, grams in sorted(profiles.items()) if grams}


def classifier(profiles: dict[str, list[int]]) -> Callable[[str], tuple[str, float]]:
    """A function of a text: language, and one minus the share of the largest
    possible distance.  Without letters, or profiles, it is ``und`` and 0."""
    names = list(profiles)
    known = np.unique(np.array([g for p in profiles.values() for g in p], np.int64))
    ranks = np.full((len(names), len(known) + 1), -1, np.int64)
    for row, profile in zip(ranks, profiles.values()):
        row[np.searchsorted(known, np.array(profile, np.int64))] = np.arange(len(profile))
    count = gram_counter()

    def classify(text: str) -> tuple[str, float]:
        own = top_grams(*count(text))
        if not len(own) or not names:
            return UNKNOWN, 0.0
        at = np.searchsorted(known, own)
        at[known[np.minimum(at, len(known) - 1)] != own] = len(known)
        theirs = ranks[:, at]
        far = np.where(theirs < 0, RANKS, np.abs(theirs - np.arange(len(own)))).sum(axis=1)
        best = int(far.argmin())
        return names[best], float(1 - far[best] / (RANKS * len(own)))

    return classify


def identify(docs: DataFrame, profiles: dict[str, list[int]], text: str = "text",
             keep: list[str] | None = None, result: str = "result") -> DataFrame:
    """``keep`` and a struct ``result`` of lang_pred and score for each whole text."""
    return map_texts(docs, text, lambda: classifier(profiles), "lang_pred string, score double", keep, result)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    profiles = learn_profiles(docs.filter(~held_out))
    return identify(docs, profiles, keep=["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "result.lang_pred", "result.score")
