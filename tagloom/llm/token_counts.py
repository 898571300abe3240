"""Token counts without encoding: most words are one token as a whole.

A string of a BPE vocabulary need not be what the encoder makes of that string.
Each one is therefore encoded once, alone, before the documents are read.
Those proven to be a single token are looked up; only other pieces of a text
are merged.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Callable

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tagloom.llm.texts import map_texts
from tagloom.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
LIMIT = 512          # tokens that a document may have before it is marked

# How a byte-level tokenizer splits texts; no token crosses a piece.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SEEN_BYTES = 8 << 20     # characters of merged pieces that a worker remembers
_UNSETTLED = -1 << 60


def read_definition(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """The tokenizer file's text; ``folder`` defaults to the variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def piece_counter(definition: str) -> Callable[[str], int]:
    """A function of one piece: its number of tokens, by merging."""
    model = Tokenizer.from_str(definition).model
    as_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
    return lambda piece: len(model.tokenize(as_bytes(piece)[0][0])) if piece else 0


def whole_tokens(definition: str) -> list[str]:
    """Vocabulary strings that the encoder leaves whole when they stand alone."""
    parsed = json.loads(definition)
    if parsed["model"]["type"] != "BPE" or (parsed["pre_tokenizer"] or {}).get("type") != "ByteLevel" or parsed["normalizer"]:
        raise ValueError("not a byte-level BPE tokenizer")
    tokenizer = Tokenizer.from_str(definition)
    letters = set(ByteLevel.alphabet())
    proven = [t for t in parsed["model"]["vocab"] if letters.issuperset(t) and len(tokenizer.model.tokenize(t)) == 1]
    texts = ((tokenizer.decoder.decode([t]), t) for t in proven)
    back = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
    # Parts of a character are tokens too, but never a piece of a text.
    return [text for text, t in texts if text and back(text)[0][0] == t]


class _Merged(dict):
    """Token counts of whole tokens, and of pieces merged so far.

    A piece with characters newer than this Python's tables may be split
    elsewhere by the tokenizer's own tables, so it has no count of its own.
    """

    def __init__(self, whole: list[str], count: Callable[[str], int]):
        super().__init__(dict.fromkeys(whole, 1))
        self.count, self.left = count, SEEN_BYTES

    def __missing__(self, piece: str) -> int:
        if not piece.isascii() and any(unicodedata.category(c) == "Cn" for c in set(piece)):
            return _UNSETTLED
        n = self.count(piece)
        if len(piece) <= min(64, self.left):
            self.left -= len(piece)
            self[piece] = n
        return n


def counter(definition: str, whole: list[str]) -> Callable[[str], int]:
    """A function of a text: the number of tokens that the library gives it.

    As there, special tokens written out in a text count as one token each.
    """
    tokenizer = Tokenizer.from_str(definition)
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    apart = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
    pieces, sizes = regex.compile(SPLIT).findall, _Merged(whole, piece_counter(definition))

    def count(text: str) -> int:
        parts = apart.split(text) if apart else [text]
        n = len(parts) - 1 + sum(sum(map(sizes.__getitem__, pieces(part))) for part in parts)
        return n if n >= 0 else len(tokenizer.encode(text, add_special_tokens=False).ids)

    return count


def count_tokens(docs: DataFrame, definition: str, text: str = "text", keep: list[str] | None = None,
                 result: str = "result") -> DataFrame:
    """``keep`` (default: all columns) and a struct ``result`` with ``n_tokens``.

    A null or empty text has no tokens.
    """
    whole = whole_tokens(definition)

    def make():
        count = counter(definition, whole)
        return lambda t: (count(t),)

    return map_texts(docs, text, make, "n_tokens bigint", keep, result)


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None, limit: int = LIMIT) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"))
    return count_tokens(docs, read_definition(tokenizers), keep=["doc_id", "n_bytes"]).select(
        "doc_id", "n_bytes", "result.n_tokens", (F.col("result.n_tokens") > limit).alias("over_limit"))
