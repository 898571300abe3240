"""Streaming jobs: equal to the batch jobs, and neither losing nor duplicating
rows across a stop, a restart from the checkpoint, or a replayed batch."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F
from tagloom.streaming.sinks import append_once


def stage_in_parts(spark, src_folder, table, dst_folder, order_col, parts=4):
    """Copy a table into ``parts`` files, each a contiguous range of ``order_col``."""
    df = spark.read.parquet(f"{src_folder}/{table}.parquet")
    ranked = df.withColumn("__part", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for i in range(1, parts + 1):
        path = f"{dst_folder}/{table}_part{i}"
        ranked.where(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def move_part(spark, part_path, folder, table):
    """Publish one staged part into the table folder the stream reads."""
    spark.read.parquet(part_path).coalesce(1).write.mode("append").parquet(
        f"{folder}/{table}.parquet")


def test_append_once_partitions(spark, scratch_dir):
    df = spark.createDataFrame([(1, "a", "x"), (2, "b", "x"), (3, "c", "y")], "k int, v string, p string")
    path = f"{scratch_dir}/t"
    append_once(df, path, ["k"], ["p"])
    more = spark.createDataFrame([(3, "c", "y"), (4, "d", "y")], "k int, v string, p string")
    append_once(more, path, ["k"], ["p"])
    got = sorted(tuple(r) for r in spark.read.parquet(path).select("k", "v", "p").collect())
    assert got == [(1, "a", "x"), (2, "b", "x"), (3, "c", "y"), (4, "d", "y")]


def _staged_stream(spark, small_dir, scratch_dir, table, order_col, run, parts=3):
    """Run ``run(live_folder)`` after publishing each staged part: a stop and a
    restart from the same checkpoint between parts."""
    staged = stage_in_parts(spark, small_dir, table, scratch_dir, order_col, parts)
    live = f"{scratch_dir}/live"
    for p in staged:
        move_part(spark, p, live, table)
        run(live).awaitTermination()
    return live
