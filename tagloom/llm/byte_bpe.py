"""Byte-level BPE by dynamic programming over prefixes.

The BPE encoding of a byte string has one last token, and so has every prefix
of the string.  The encoder stores that token for each prefix.  The last token
of a longer prefix is the token that ends there and may follow the last token
before it.  Appended bytes therefore extend the table, and an edit renews it
only from the place of the edit.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable
from itertools import chain

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm.texts import map_texts
from tagloom.sources.tables import read_table

# The split pattern that belongs to the rank files: a token never crosses a match.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
_SEEN, _SEEN_LENGTH = 200_000, 64
HEAD = 6             # bytes of a piece's beginning that are looked up together


class _Seen(dict):
    """Results of ``make`` for the short keys met so far; starts anew when full."""

    def __init__(self, make: Callable):
        self.make = make

    def __missing__(self, key):
        value = self.make(key)
        if len(key) <= _SEEN_LENGTH:
            if len(self) >= _SEEN:
                self.clear()
            self[key] = value
        return value


class Vocabulary:
    """Tokens, their ids (the order of the merges), and the merge behind each."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.ids = {t: i for i, t in enumerate(tokens)}
        self.parts = [(i, i) for i in range(len(tokens))]  # a single byte has no parts
        self.merged: dict[tuple[int, int], int] = {}
        self.borders = _Seen(lambda pair: self.may_follow(*pair))
        for i, token in enumerate(tokens):
            for cut in range(1, len(token)):
                a, b = self.ids.get(token[:cut], i), self.ids.get(token[cut:], i)
                if a < i and b < i and self.may_follow(a, b):
                    self.parts[i] = a, b
                    self.merged[a, b] = i
                    break

    @classmethod
    def read(cls, folder: str | None = None, name: str = RANK_FILE) -> Vocabulary:
        """From a rank file in ``folder`` (default: the variable TOKENIZER_DIR)."""
        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as lines:
            ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
        return cls([ranks[i] for i in range(len(ranks))])

    def may_follow(self, left: int, right: int) -> bool:
        """Whether BPE leaves a token border between the two.

        Undo the merges of both tokens from the latest to the earliest.  If the
        parts that then meet at the border have a merge earlier than the one
        just undone, BPE would have merged across the border.
        """
        undone = len(self.tokens)
        while True:
            if self.merged.get((left, right), undone) < undone:
                return False
            a, b = self.parts[left][1], self.parts[right][0]
            if a == left and b == right:
                return True
            # Equal merges run from left to right, so the left token's came first.
            if b == right or (a != left and left > right):
                undone, left = left, a
            else:
                undone, right = right + 1, b


class PrefixTable:
    """The last token of every prefix of a growing byte string."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", [-1]
        self.append(data)

    def extended(self, more: bytes) -> PrefixTable:
        """A new table for this one's bytes and ``more``."""
        table = PrefixTable(self.vocabulary)
        table.data, table.last = self.data, self.last.copy()
        table.append(more)
        return table

    def append(self, more: bytes) -> None:
        v, last = self.vocabulary, self.last
        done = len(self.data)
        self.data = data = self.data + more
        ids, borders = v.ids, v.borders
        for end in range(done + 1, len(data) + 1):
            # One token alone fits, so the search may begin with the shortest.
            for start in range(end - 1, -1, -1):
                token = ids.get(data[start:end])
                if token is not None and (not start or borders[last[start], token]):
                    last.append(token)
                    break

    def replace(self, start: int, end: int, new: bytes) -> None:
        """Put ``new`` in place of the bytes from ``start`` to ``end``."""
        rest = self.data[end:]
        self.data = self.data[:start]
        del self.last[start + 1:]
        self.append(new + rest)

    def ids(self) -> tuple[int, ...]:
        at, found = len(self.data), []
        while at:
            found.append(self.last[at])
            at -= len(self.vocabulary.tokens[found[-1]])
        return tuple(found[::-1])


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", keep: list[str] | None = None,
           result: str = "result", decoded: bool = False) -> DataFrame:
    """``keep`` and a struct ``result`` with the array ``ids`` of each whole text.

    A null or empty text has no ids.  Special tokens are ordinary text.  With
    ``decoded``, the struct also has the ``bytes`` that the ids stand for, so
    that encoding and decoding need one worker and one vocabulary.
    """
    tokens = vocabulary.tokens

    def make():
        vocabulary = Vocabulary(tokens)
        split = regex.compile(SPLIT).findall
        # Many pieces begin alike; each beginning is worked out once.
        heads = _Seen(lambda head: PrefixTable(vocabulary, head))

        def ids(piece: str) -> tuple[int, ...]:
            data = piece.encode()
            return heads[data[:HEAD]].extended(data[HEAD:]).ids()

        pieces = _Seen(ids)

        def of(t: str) -> tuple:
            found = list(chain.from_iterable(map(pieces.__getitem__, split(t))))
            return (found, b"".join(map(tokens.__getitem__, found))) if decoded else (found,)

        return of

    return map_texts(docs, text, make, "ids array<int>, bytes binary" if decoded else "ids array<int>", keep, result)


def decode(encoded: DataFrame, vocabulary: Vocabulary, ids: str = "ids",
           keep: list[str] | None = None, result: str = "result") -> DataFrame:
    """``keep`` and a struct ``result`` with the ``bytes`` that the ids stand for."""
    tokens = vocabulary.tokens

    def join(found) -> tuple[bytes]:
        return (b"".join(map(tokens.__getitem__, found.tolist() if len(found) else ())),)

    return map_texts(encoded, ids, lambda: join, "bytes binary", keep, result)


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the
    bytes decoded from them, by which a copy elsewhere can be compared."""
    vocabulary = Vocabulary.read(tokenizers)
    ids = encode(read_table(spark, folder, "documents"), vocabulary, keep=["doc_id"]).select("doc_id", "result.ids")
    summed = ids.select("doc_id", "ids", F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"))
    return decode(summed.withColumn("n_tokens", F.size("ids").cast("long")), vocabulary,
                  keep=["doc_id", "n_tokens", "ids_sha256"]).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("result.bytes", 256).alias("decoded_sha256"))
