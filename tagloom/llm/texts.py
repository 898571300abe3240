"""Shared helpers: whole texts through Arrow batches, words, shingles."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

SPACES = " \t\n\x0b\x0c\r"
SHINGLE_WORDS = 5

_ODD = np.uint64(0x9E3779B97F4A7C15)


def map_texts(docs: DataFrame, text: str, make: Callable[[], Callable[[str], tuple]],
              fields: str, keep: list[str] | None = None, result: str = "result") -> DataFrame:
    """The columns ``keep`` (default: all) and a struct ``result`` per row.

    ``make`` runs once per task and returns the function of one text, so
    models are set up once.  A null text counts as empty; an array comes as
    a numpy array.  Slices of 256 rows
    bound what a task holds besides Spark's own batch.
    """
    keep = docs.columns if keep is None else keep
    kind = T.StructType.fromDDL(fields)
    schema = T.StructType([*(docs.schema[c] for c in keep), T.StructField(result, kind)])
    arrow = list(to_arrow_schema(kind))
    extra = [] if text in keep else [F.col(f"`{text}`").alias("__text")]
    source = docs.select(*(F.col(f"`{c}`") for c in keep), *extra)
    place = len(keep) if extra else keep.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gc.collect()  # a worker's earlier tasks leave tables in reference cycles
        of = make()
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                part = whole.slice(at, 256)
                read = part.column(place)
                values = read.to_numpy(False) if pa.types.is_list(read.type) else read.to_pylist()
                rows = [of("" if t is None else t) for t in values]
                columns = [pa.array(list(c), f.type) for c, f in zip(zip(*rows), arrow)]
                out = pa.StructArray.from_arrays(columns, fields=list(arrow))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:len(keep)], out], names=[*keep, result])

    return source.mapInArrow(run, schema)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def split_words(text: str) -> list[bytes]:
    """UTF-8 words between blanks and the control characters 9 to 13."""
    return text.encode("utf-8", "surrogatepass").split()


def lower_ascii(text: str) -> bytes:
    """UTF-8 bytes with A-Z lower-cased and other letters left alone."""
    return text.encode("utf-8", "surrogatepass").lower()


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hash of every run of ``size`` words, in order; a shorter text is one run."""
    if not len(words):
        return words
    size = min(size, len(words))
    runs = len(words) - size + 1
    total = np.full(runs, size, np.uint64)
    for k in range(size):
        total = total * _ODD + mix(words[k:k + runs])
    return mix(total)
