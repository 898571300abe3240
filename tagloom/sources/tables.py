"""Table access by name inside a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of ``<folder>/<name>.parquet``.

    Column pruning and filters written after this call reach the Parquet scan
    (``ReadSchema`` / ``PushedFilters`` in ``explain``).
    """
    return spark.read.parquet(table_path(folder, name))


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of the same table, schema taken from the batch reader.

    The table may be a folder or a single file; a stream takes the latter only
    from a pattern, here one that fits this name alone.
    """
    path = table_path(folder, f"[{name[0]}]{name[1:]}")
    schema = read_table(spark, folder, name).schema
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)

