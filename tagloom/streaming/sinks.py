"""Replay-safe sinks for micro-batches.

A micro-batch may be executed again after a failure (its output written,
its offsets not yet committed).  ``append_once`` makes such replays, and
redelivered records in later batches, add nothing: the batch is anti-joined
with the keys already stored in the partitions it touches, then appended.
Only those partitions are read, so the cost per batch follows the batch, not
the table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.calendar import MS_PER_DAY

DAY = "store_day"


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def store_days(df: DataFrame, time: str, margin_ms: int = 0) -> tuple[int, int] | None:
    """First and last day number of ``time`` (epoch milliseconds), the margin
    included; None without rows."""
    ends = df.agg(F.min(time), F.max(time)).first()
    if ends[0] is None:
        return None
    return (ends[0] - margin_ms) // MS_PER_DAY, (ends[1] + margin_ms) // MS_PER_DAY


def append_once(
    batch: DataFrame,
    path: str,
    key_cols: Sequence[str],
    partition_cols: Sequence[str] = (),
    time: str | None = None,
) -> None:
    """Append rows of ``batch`` whose key is not yet stored at ``path``.

    ``batch`` must hold each key once.  Keys must determine the partition, so
    a stored copy of a key is always found in the partitions the batch
    touches.  Partition values are never null.  The store is read with the
    batch's schema, so it may still be empty.

    ``time`` names a column of epoch milliseconds that the key determines.  The
    store is then also partitioned by its day, and only the batch's own days are
    read; their list is as long as the calendar at most.

    The store's columns are kept beside it, so that :func:`read_store` can read
    one that never received a row.
    """
    spark = batch.sparkSession
    parts = list(partition_cols)
    if time:
        day = F.coalesce(F.floor(F.col(time) / MS_PER_DAY), F.lit(0))
        batch = batch.withColumn(DAY, day)
        parts.append(DAY)
    if not exists(spark, f"{path}.schema"):
        spark.createDataFrame([], batch.schema).write.mode("ignore").parquet(f"{path}.schema")
    again = exists(spark, path)
    if again:   # else the rows are only written, and need not be kept
        batch = batch.persist()
    try:
        new = batch
        if again:
            stored = spark.read.schema(batch.schema).parquet(path)
            if time:
                days = [r[0] for r in batch.select(DAY).distinct().collect()]
                if not days:
                    return
                stored = stored.where(F.col(DAY).isin(days))
            if partition_cols:
                touched = batch.select(*partition_cols).distinct()
                stored = stored.join(touched, list(partition_cols), "left_semi")
            stored = stored.select(*[F.col(k).alias(f"__stored_{k}") for k in key_cols])
            # Null-safe key equality: a key part may be null (e.g. no element index).
            same = [batch[k].eqNullSafe(stored[f"__stored_{k}"]) for k in key_cols]
            new = batch.join(stored, reduce(Column.__and__, same), "left_anti")
        if parts:
            # Few files per partition; large partitions are split over tasks.
            new = new.hint("rebalance", *parts)
        writer = new.write.mode("append")
        (writer.partitionBy(*parts) if parts else writer).parquet(path)
    finally:
        if again:
            batch.unpersist()


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """The rows that :func:`append_once` stored at ``path``, if any."""
    schema = spark.read.parquet(f"{path}.schema").schema
    return spark.read.schema(schema).parquet(path)


# ---------------------------------------------------------------- tables kept by part

VERSION = "version"


def latest_parts(spark: SparkSession, path: str, schema: str, part: str, before: int | None = None) -> DataFrame:
    """The rows of the newest version of each part, of those before ``before``."""
    schema = f"{schema}, {part} string, {VERSION} bigint"
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(path)
    if before is not None:
        rows = rows.where(F.col(VERSION) < before)
    return rows.join(rows.groupBy(part).agg(F.max(VERSION).alias(VERSION)), [part, VERSION])


def write_parts(rows: DataFrame, path: str, part: str, version: int) -> None:
    """Write the parts in ``rows`` whole, as a new version of each.

    Readers see the version before until the new one is there, and a batch
    written again after a failure gives the same version.
    """
    rows = rows.withColumn(VERSION, F.lit(version)).hint("rebalance", part)
    rows.write.mode("append").partitionBy(part, VERSION).parquet(path)
