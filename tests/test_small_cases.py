"""Hand-made rows for cases that the test tables do not hold."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from tagloom.plans import dimensions
from tagloom.streaming.sinks import append_once

CHANGE = ("change_seq bigint, op string, ts_ms bigint, before string, after string, "
          "source struct<db: string, table: string>")
DAY = 86_400_000


def changes(spark, rows):
    """Envelopes from (table, op, ts_ms, image)."""
    return spark.createDataFrame(
        [(i, op, ts, image if op == "d" else None, None if op == "d" else image, ("shop", table))
         for i, (table, op, ts, image) in enumerate(rows)], CHANGE)


def log_lines(spark, *payloads):
    return spark.createDataFrame(
        [(i, 0, None, json.dumps(p)) for i, p in enumerate(payloads)],
        "log_offset bigint, log_partition int, arrived_at timestamp, payload string")


def test_numbers_keep_their_spelling(spark):
    image = '{"id": 7, "price":584.00, "big": 12345678.90, "name": "a \\"b\\": 5, \\"c\\"", "n": -1e3}'
    rules = spark.createDataFrame(
        [(1, "dim", "sku_info", None, "dim_sku", "info", "price,big,name,n", "id", "r")],
        "rule_id int, rule_kind string, source_table string, source_type string, sink_table string, "
        "sink_family string, sink_columns string, sink_row_key string, op string")
    cells = dimensions.sync_dimension_cells(changes(spark, [("sku_info", "c", 1, image)]), rules)
    assert {r.column_name: r.value for r in cells.collect()} == {
        "price": "584.00", "big": "12345678.90", "name": 'a "b": 5, "c"', "n": "-1e3"}


def test_partitioned_store_may_start_empty(spark, scratch_dir):
    batch = spark.range(3).select("id", F.lit("a").alias("part"))
    for rows in (batch.filter("id < 0"), batch, batch, batch.filter("id < 0")):
        append_once(rows, f"{scratch_dir}/store", ["id"], ["part"])
    assert sorted(r.id for r in spark.read.parquet(f"{scratch_dir}/store").collect()) == [0, 1, 2]
