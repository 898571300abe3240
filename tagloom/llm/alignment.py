"""Which tokens of two tokenizers stand for the same bytes, over a whole corpus.

Two tokens are linked where their bytes overlap.  How common a link is counts
in documents, and each document then learns how many of its links are the most
common ones.  The counting is done outside memory:

1. documents are read in chunks.  A chunk's pairs of linked ids are sorted,
   counted, and dealt by the first id into parts; each part is a compressed run;
2. the runs of a part are merged through a heap, which adds up each pair.  They
   come in the order of the first id, so its highest count is known when the
   next id begins;
3. the sums go back to the chunks that hold the pair, and from there to their
   documents.

A pair that very many documents share is one entry per chunk, so no task gets
more than its part of the vocabulary.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator
from heapq import merge
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import tiktoken
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tagloom.llm.byte_bpe import SPLIT
from tagloom.session import cut_lineage
from tagloom.sources.tables import read_table

FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"
CHUNK_DOCUMENTS = 4096
CHUNK_LINKS = 4_000_000      # a chunk ends where it has so many, whatever its documents
LONG_BLANKS = 10_000
COUNTS = ("n_a", "n_b", "n_groups", "n_links")

Encoder = Callable[[list[str]], list[list[int]]]


def read_files(folder: str | None = None, names: tuple[str, str] = FILES) -> list[bytes]:
    """Both tokenizer files; ``folder`` defaults to the variable TOKENIZER_DIR."""
    found = []
    for name in names:
        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
            found.append(file.read())
    return found


def byte_level_encoder(definition: bytes) -> tuple[Encoder, list[bytes]]:
    """Ids of texts with a blank in front, and the bytes of every token.

    A vocabulary whose ids follow its merges can be read as ranks, which tiktoken
    encodes several times faster with the same ids.  Only very long runs of
    blanks are too much for it.
    """
    tokenizer = Tokenizer.from_str(definition.decode())
    tokenizer.encode_special_tokens = True
    # The alphabet's letters stand for the bytes: printable ones for themselves, the others in order from 256 on.
    letters = sorted(map(ord, ByteLevel.alphabet()))
    own = [c for c in letters if c < 256]
    byte_of = dict(zip(letters, own + sorted(set(range(256)).difference(own))))
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    merges = [m if isinstance(m, str) else "".join(m) for m in json.loads(definition)["model"]["merges"]]
    made = [vocabulary[m.replace(" ", "")] for m in merges]
    if made != sorted(made) or min(made) < 256:
        raise ValueError("the ids don't follow the merges")
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    ranks = {bytes(byte_of[ord(c)] for c in token): i for token, i in vocabulary.items() if token not in special}
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    fast = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def encode(text: str) -> list[int]:
        if len(text) >= LONG_BLANKS and re.search(rf"\s{{{LONG_BLANKS}}}", text):
            return tokenizer.encode(text, add_special_tokens=False).ids
        return fast(text)

    return lambda texts: [encode(" " + t) for t in texts], tokens


def piece_encoder(model: bytes) -> tuple[Encoder, list[bytes]]:
    """Ids of texts, to which the model adds a blank, and the bytes of every token."""
    processor = SentencePieceProcessor(model_proto=model)
    tokens = [bytes([int(processor.id_to_piece(i)[3:5], 16)]) if processor.is_byte(i)
              else processor.id_to_piece(i).replace("▁", " ").encode() for i in range(len(processor))]
    return lambda texts: processor.encode(texts, num_threads=1), tokens


class Aligner:
    """Links between the tokens of both encodings of texts."""

    def __init__(self, files: list[bytes]):
        (self.encode_a, self.tokens_a), (self.encode_b, self.tokens_b) = byte_level_encoder(files[0]), piece_encoder(files[1])
        self.size_a, self.size_b = (np.array(list(map(len, t)), np.int64) for t in (self.tokens_a, self.tokens_b))
        self.ids = max(len(self.tokens_a), len(self.tokens_b))
        self.written = [f"{i}{mark}" for mark in ",|;" for i in range(self.ids)]

    def align(self, texts: list[str]) -> Iterator[tuple | None]:
        """(n_a, n_b, n_groups, groups, pairs) of each text; None where it is
        empty or a tokenizer doesn't give it back byte for byte."""
        for text, a, b in zip(texts, self.encode_a(texts), self.encode_b(texts)):
            data = b" " + text.encode()
            same = text and b"".join(map(self.tokens_a.__getitem__, a)) == data == b"".join(map(self.tokens_b.__getitem__, b))
            yield self.link(np.array(a), np.array(b), len(data)) if same else None

    def link(self, a: np.ndarray, b: np.ndarray, size: int) -> tuple:
        """The links of the tokens ``a`` and ``b``, both of the same ``size`` bytes.

        Between two neighbouring borders lies exactly one pair of overlapping tokens.
        """
        ends = np.zeros(size + 1, np.int8)
        ends[np.cumsum(self.size_a[a])] = 1
        ends[np.cumsum(self.size_b[b])] += 2
        ends = ends[ends > 0]                            # which tokens end at each border
        of_a, of_b = ends & 1, ends >> 1
        at_a, at_b = np.cumsum(of_a) - of_a, np.cumsum(of_b) - of_b
        both = np.flatnonzero(ends == 3)
        last_a, last_b = at_a[both], at_b[both]          # last tokens of each group
        # Each id is written with the mark that follows it: those of a, then those of b, group by group.
        code_a, code_b = a.copy(), b.copy()
        code_a[last_a] += self.ids
        code_b[last_b] += 2 * self.ids
        many_a, many_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.repeat(last_b + 1 - many_b, many_a)] = code_a
        order[np.arange(len(b)) + np.repeat(last_a + 1, many_b)] = code_b
        groups = "".join(map(self.written.__getitem__, order.tolist()))[:-1]
        return len(a), len(b), len(both), groups, a[at_a] << 32 | b[at_b]


def _pack(values: np.ndarray) -> bytes:
    return zstandard.compress(values.tobytes(), 1)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), kind)


def _chunk_schema(key: str) -> T.StructType:
    counts = ", ".join(f"{c}: bigint" for c in COUNTS)
    return T.StructType.fromDDL(
        f"documents array<struct<key: {key}, {counts}, groups_sha256: string, n_pairs: int>>, links binary, "
        "runs array<struct<part: int, pairs: binary, counts: binary>>")


def chunks(docs: DataFrame, files: list[bytes], parts: int) -> DataFrame:
    """One row per chunk of ``docs`` (key, text): its documents, the links of
    each as places in the chunk's sorted pairs, and the runs of these pairs."""
    kind = _chunk_schema(docs.schema["key"].dataType.simpleString())
    schema = to_arrow_schema(kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(files)
        none = np.empty(0, np.int64)

        def row(documents: list[tuple], pairs: list[np.ndarray], times: list[np.ndarray]) -> pa.RecordBatch:
            held, place, counts = np.unique(np.concatenate([none, *pairs]), return_inverse=True, return_counts=True)
            links = _pack(np.stack((place, np.concatenate([none, *times]))).astype(np.uint32))
            part = (held >> 32) % parts
            runs = [{"part": p, "pairs": _pack(held[part == p]), "counts": _pack(counts[part == p])} for p in np.unique(part).tolist()]
            names = "key", *COUNTS, "groups_sha256", "n_pairs"
            return pa.RecordBatch.from_pylist([{"documents": [dict(zip(names, d)) for d in documents], "links": links, "runs": runs}], schema)

        documents, pairs, times, n = [], [], [], 0
        for whole in batches:
            for start in range(0, whole.num_rows, 64):
                keys, texts = (column.to_pylist() for column in whole.slice(start, 64).columns)
                for key, links in zip(keys, aligner.align([t or "" for t in texts])):
                    if links is None:
                        documents.append((key, 0, 0, 0, 0, "", 0))
                        continue
                    n_a, n_b, n_groups, groups, linked = links
                    found, often = np.unique(linked, return_counts=True)
                    digest = hashlib.sha256(groups.encode()).hexdigest()
                    documents.append((key, n_a, n_b, n_groups, len(linked), digest, len(found)))
                    pairs.append(found)
                    times.append(often)
                    n += len(found)
                if len(documents) >= CHUNK_DOCUMENTS or n >= CHUNK_LINKS:
                    yield row(documents, pairs, times)
                    documents, pairs, times, n = [], [], [], 0
        if documents:
            yield row(documents, pairs, times)

    return docs.mapInArrow(run, kind)


def merge_runs(runs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each pair of sorted runs once, its summed count, and whether that is the
    highest of its first id."""
    first = itemgetter(0)
    pairs, totals = [], []
    for pair, same in groupby(merge(*(zip(p.tolist(), c.tolist()) for p, c in runs), key=first), first):
        pairs.append(pair)
        totals.append(sum(n for _, n in same))
    pairs, totals = np.array(pairs, np.int64), np.array(totals, np.int64)
    side = pairs >> 32
    starts = np.flatnonzero(np.append(True, side[1:] != side[:-1]))
    highest = np.repeat(np.maximum.reduceat(totals, starts), np.diff(np.append(starts, len(side))))
    return pairs, totals, totals == highest


def align_tokens(docs: DataFrame, files: list[bytes], key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) of every row.

    ``n_links`` counts the overlapping tokens of both encodings, ``n_best``
    those whose pair is in as many documents as any with the same first token,
    and ``count_sum`` adds up these documents over the links.  Null and empty
    texts, and those that a tokenizer doesn't give back byte for byte, have no
    tokens.  Each row counts as a document, also where keys repeat.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    held = cut_lineage(chunks(rows, files, parts).withColumn("chunk", F.monotonically_increasing_id()))

    def count(table: pa.Table) -> pa.Table:
        runs = [(_unpack(p, np.int64), _unpack(c, np.int64)) for p, c in zip(table["pairs"].to_pylist(), table["counts"].to_pylist())]
        pairs, totals, best = merge_runs(runs)
        coded = totals << 1 | best
        return pa.table({"chunk": table["chunk"], "part": table["part"],
                         "coded": pa.array([_pack(coded[np.searchsorted(pairs, p)]) for p, _ in runs], pa.binary())})

    runs = held.select("chunk", F.inline("runs"))
    sums = runs.groupBy("part").applyInArrow(count, "chunk bigint, part int, coded binary")
    sums = sums.groupBy("chunk").agg(F.collect_list(F.struct("part", "coded")).alias("sums"))
    # The chunk's own runs tell which places of its sorted pairs a part has.
    back = held.select("chunk", "documents", "links", F.transform("runs", lambda r: F.struct(r["part"], r["pairs"])).alias("runs"))

    def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                documents, links, runs, sums = (batch.column(c)[row] for c in range(4))
                coded = {s["part"]: _unpack(s["coded"], np.int64) for s in sums.as_py() or []}
                pairs = [(_unpack(r["pairs"], np.int64), coded[r["part"]]) for r in runs.as_py()]
                documents = pa.RecordBatch.from_struct_array(documents.values)
                n = documents.column("n_pairs").to_numpy()
                best, total = np.zeros(len(n), np.int64), np.zeros(len(n), np.int64)
                if pairs:
                    order = np.argsort(np.concatenate([p for p, _ in pairs]), kind="stable")
                    value = np.concatenate([c for _, c in pairs])[order]
                    place, times = _unpack(links.as_py(), np.uint32).reshape(2, -1).astype(np.int64)
                    starts = (np.cumsum(n) - n)[n > 0]
                    best[n > 0] = np.add.reduceat((value[place] & 1) * times, starts)
                    total[n > 0] = np.add.reduceat((value[place] >> 1) * times, starts)
                yield pa.RecordBatch.from_arrays(
                    [*documents.columns[:5], pa.array(best), pa.array(total), documents.column("groups_sha256")], names=names)

    sums_of = [T.StructField(c, T.LongType()) for c in (*COUNTS, "n_best", "count_sum")]
    schema = T.StructType([T.StructField(key, docs.schema[key].dataType), *sums_of, T.StructField("groups_sha256", T.StringType())])
    names = schema.names
    return back.join(sums, "chunk", "left").select("documents", "links", "runs", "sums").mapInArrow(share, schema)


def document_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Links between the tokens of two public tokenizers in every document."""
    return align_tokens(read_table(spark, folder, "documents"), read_files(tokenizers))
