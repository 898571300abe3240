"""Probability of a text over all its segmentations into known subwords.

The subwords and their first scores come from an existing vocabulary file.  A
word is a lattice: every way to cut it into subwords is a path, whose
probability is the product of its subwords'.  The forward recursion adds up
all paths in log space.  The subwords' probabilities are re-estimated on the
training texts: each word of the corpus gives every subword its expected
count over the word's paths.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm.texts import lower_ascii
from tagloom.session import cut_lineage
from tagloom.sources.tables import read_table

PIECE_FILE = "piece_bpe_32k.model"
COMMON = 500_000     # a word is common if it is at least one in so many of the corpus
END = b""            # the token after the last word of a text
_START = b" "        # marks the start of a word, as no word has a blank
_BASE, _SPREAD = np.uint64(0x100000001B3), 0x9E3779B97F4A7C15


class Pieces:
    """Subwords as bytes, with log probabilities; any byte is a subword too."""

    def __init__(self, pieces: list[bytes], log_p: np.ndarray):
        self.pieces, self.log_p = pieces, log_p
        self.longest = max(map(len, pieces))
        keys = np.array([self._hash(p) for p in pieces], np.uint64)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.hint = np.zeros(1 << 20, bool)
        self.hint[self.keys >> np.uint64(44)] = True

    def _hash(self, piece: bytes) -> int:
        total = 0
        for c in piece:
            total = (total * int(_BASE) + c + 1) & (2**64 - 1)
        return total * _SPREAD & (2**64 - 1)

    @classmethod
    def read(cls, folder: str | None = None, name: str = PIECE_FILE) -> Pieces:
        """From a vocabulary file in ``folder`` (default: the variable TOKENIZER_DIR).

        The file scores its subwords by rank, which counts as a Zipf weight.
        """
        import sentencepiece

        v = sentencepiece.SentencePieceProcessor(
            model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
        weights = {bytes([b]): 1e-6 for b in range(256)}
        for i in range(v.get_piece_size()):
            if not (v.is_control(i) or v.is_unknown(i) or v.is_byte(i) or v.is_unused(i)):
                piece = v.id_to_piece(i).replace("▁", " ").encode()
                if piece.rfind(_START) <= 0:
                    weights[piece] = 1 / (10 - v.get_score(i))
        p = np.array(list(weights.values()))
        return cls(list(weights), np.log(p / p.sum()))

    def lattices(self, words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Blocks of words of like length: their places, lengths, and the subword
        that ends at each byte with each length (-1: none)."""
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        order = np.argsort(lengths, kind="stable")
        at = 0
        while at < len(order):
            # A block holds about a million lattice cells, or one word.
            room = max(1, (1 << 20) // (int(lengths[order[at]]) * self.longest))
            block = order[at:at + room]
            block = block[lengths[block] <= 2 * lengths[block[0]]]
            at += len(block)
            yield block, lengths[block], self._cells([words[i] for i in block])

    def _cells(self, words: list[bytes]) -> np.ndarray:
        width = max(map(len, words)) + 1
        text = np.frombuffer(b"".join((_START + w).ljust(width, b"\0") for w in words), np.uint8)
        text = text.reshape(len(words), width).astype(np.uint64) + np.uint64(1)
        cells = np.full((width, self.longest, len(words)), -1, np.int32)
        run = np.zeros((width, len(words)), np.uint64)
        columns = np.ascontiguousarray(text.T)
        powers = np.cumprod(np.append(np.uint64(1), np.full(self.longest, _BASE)))
        for n in range(min(self.longest, width)):  # run[e]: hash of the n + 1 bytes that end at e
            run[n:] = columns[n:] if n == 0 else run[n:] + columns[:width - n] * powers[n]
            keys = run[n:] * np.uint64(_SPREAD)
            likely = np.nonzero(self.hint[keys >> np.uint64(44)])
            wanted = keys[likely]
            found = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            hit = self.keys[found] == wanted
            cells[likely[0][hit] + n, n, likely[1][hit]] = self.order[found[hit]]
        return cells

    def forward(self, cells: np.ndarray) -> np.ndarray:
        """Log probability of each prefix of each word, summed over its paths."""
        width, longest, n = cells.shape
        log_p = np.append(self.log_p, -np.inf)
        total = np.full((width + longest, n), -np.inf)  # row longest + e: the first e bytes, less one row
        total[longest - 1] = 0.0
        for end in range(width):
            sizes = min(longest, end + 1)
            paths = log_p[cells[end, :sizes]] + total[end + longest - sizes:end + longest][::-1]
            total[end + longest] = _log_sum(paths)
        return total[longest - 1:]

    def log_probabilities(self, words: list[bytes]) -> np.ndarray:
        out = np.empty(len(words))
        for block, lengths, cells in self.lattices(words):
            out[block] = self.forward(cells)[lengths, np.arange(len(block))]
        return out

    def expected_counts(self, words: list[bytes], times: np.ndarray) -> np.ndarray:
        """How often each subword is used, over all paths of all words."""
        counts = np.zeros(len(self.pieces))
        log_p = np.append(self.log_p, -np.inf)
        for block, lengths, cells in self.lattices(words):
            width, longest, n = cells.shape
            before, here = self.forward(cells), np.arange(n)
            whole = before[lengths, here]
            after = np.full((width + longest + 1, n), -np.inf)  # log probability of the rest
            after[lengths, here] = 0.0
            for end in range(width, 0, -1):
                for size in range(1, min(longest, end) + 1):
                    used = cells[end - 1, size - 1]
                    on = np.nonzero((used >= 0) & np.isfinite(after[end]))[0]
                    if len(on):
                        rest = log_p[used[on]] + after[end, on]
                        share = np.exp(before[end - size, on] + rest - whole[on])
                        counts += np.bincount(used[on], share * times[block[on]], len(counts))
                        after[end - size, on] = np.logaddexp(after[end - size, on], rest)
        return counts


def _log_sum(x: np.ndarray) -> np.ndarray:
    most = x.max(axis=0)
    safe = np.where(np.isfinite(most), most, 0.0)
    with np.errstate(divide="ignore"):
        return np.log(np.exp(x - safe).sum(axis=0)) + safe


def count_words(docs: DataFrame, learn: Column, text: str = "text") -> DataFrame:
    """(word, times, n) for every word of the whole texts, each of which ends in
    one END token: how often it occurs, and how often where ``learn`` holds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: tuple[Counter[bytes], ...] = Counter(), Counter()
            for t, learned in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts[bool(learned)].update(lower_ascii(t or "").split())
                counts[bool(learned)][END] += 1
            for n, learned in zip(counts, (0, 1)):
                times = np.fromiter(n.values(), np.int64, len(n))
                yield pa.RecordBatch.from_arrays([pa.array(list(n), pa.binary()), pa.array(times), pa.array(times * learned)],
                                                 names=["word", "times", "n"])

    return (docs.select(text, learn).mapInArrow(run, "word binary, times bigint, n bigint")
            .groupBy("word").agg(F.sum("times").alias("times"), F.sum("n").alias("n")))


def fit(counts: DataFrame, pieces: Pieces) -> Pieces:
    """The subwords with probabilities from their expected counts in the corpus.

    Tasks add up the counts of their words, so what reaches the driver is one
    number per subword.
    """
    names, log_p = pieces.pieces, pieces.log_p

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, total = Pieces(names, log_p), np.zeros(len(names))
        for batch in batches:
            total += model.expected_counts(batch.column(0).to_pylist(), batch.column(1).to_numpy())
        used = np.nonzero(total)[0]
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["piece", "n"])

    found = counts.select("word", "n").mapInArrow(run, "piece bigint, n double").groupBy("piece").agg(F.sum("n"))
    total = np.full(len(names), 0.01)  # no subword is impossible
    for piece, n in found.collect():
        total[piece] += n
    return Pieces(names, np.log(total / total.sum()))


def score_words(words: DataFrame, pieces: Pieces) -> DataFrame:
    """The words with ``log_p``, the log10 probability of each over its lattice."""
    names, log_p = pieces.pieces, pieces.log_p

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Pieces(names, log_p)
        for batch in batches:
            scores = model.log_probabilities(batch.column(0).to_pylist()) / np.log(10)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=["word", "times", "n", "log_p"])

    return words.select("word", "times", "n").mapInArrow(run, "word binary, times bigint, n bigint, log_p double")


def score_texts(docs: DataFrame, words: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its tokens, those known from the corpus, the corpus size,
    and log10 probabilities by word counts (base_score) and by the lattice.

    ``words`` has every word of the texts, so each lattice is worked out once.
    Common words go to every task; there are at most COMMON of them, as the
    times of all words add up to the corpus.  The other words of a text are
    joined, and none of those is frequent, so no join key is hot.  Rows with
    equal keys count as one document.
    """
    total, corpus, distinct = words.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("times", "n")), F.count_if(F.col("n") > 0)).first()
    common = {bytes(r["word"]): (r["n"], r["log_p"])
              for r in words.filter(F.col("times") * COMMON >= total).collect()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_here = {w: (n > 0, float(np.log10(n + 0.5)), p) for w, (n, p) in common.items()}
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                part, rows = whole.slice(at, 256), []
                for doc, t in zip(*(c.to_pylist() for c in part.columns)):
                    counts = Counter(lower_ascii(t or "").split())
                    counts[END] += 1
                    # The first entry holds what is known here.  Its key has a
                    # blank, so it is no word, and it differs between texts.
                    known, log_n, score, rest, times = 0, 0.0, 0.0, [b" %d " % len(rows) + str(doc).encode()], [0]
                    for w, n in counts.items():
                        c = known_here.get(w)
                        if c is None:
                            rest.append(w)
                            times.append(n)
                        else:
                            known += n * c[0]
                            log_n += n * c[1]
                            score += n * c[2]
                    rows.append((counts.total(), known, log_n, score, rest, times))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(list(c), kind) for c, kind in zip(zip(*rows), kinds))],
                    names=["key", *own, "word", "here"])

    own = ["n_tokens", "n_known", "log_n", "score"]
    kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.binary()), pa.list_(pa.int64())]
    schema = (f"key {docs.schema[key].dataType.simpleString()}, n_tokens bigint, n_known bigint, log_n double, "
              "score double, word array<binary>, here array<bigint>")
    rest = (docs.select(key, text).mapInArrow(run, schema)
            .select("key", *own, F.posexplode(F.arrays_zip("word", "here")).alias("at", "w"))
            .select("key", *(F.when(F.col("at") == 0, F.col(c)).otherwise(0).alias(c) for c in own), "w.word", "w.here")
            .join(words.select("word", "n", "log_p"), "word", "left"))
    all_words = float(np.log10(corpus + 0.5 * (distinct + 1)))
    n, here = F.coalesce("n", F.lit(0)), F.col("here")
    return (rest.groupBy("key").agg(
        F.sum("n_tokens").alias("n_tokens"), F.sum(F.col("n_known") + F.when(n > 0, here).otherwise(0)).alias("n_known"),
        F.sum(F.col("log_n") + here * F.log10(n + 0.5)).alias("log_n"),
        F.sum(F.col("score") + here * F.coalesce("log_p", F.lit(0.0))).alias("score"))
        .select(F.col("key").alias(key), "n_tokens", "n_known", F.lit(corpus).cast("long").alias("train_tokens"),
                (F.col("log_n") - F.col("n_tokens") * all_words).alias("base_score"), "score"))


def document_likelihoods(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Log probability of every document under models of four fifths of them."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    words = cut_lineage(count_words(docs, ~held_out))
    pieces = fit(words.filter("n > 0"), Pieces.read(tokenizers))
    return score_texts(docs, cut_lineage(score_words(words, pieces))).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
