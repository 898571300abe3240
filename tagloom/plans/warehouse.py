"""Warehouse loading of order scores through a replay-safe streaming append."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tagloom.plans.orders import order_score_build
from tagloom.session import checkpoint_root
from tagloom.streaming.jobs import run_warehouse_append


WAREHOUSE_COLUMNS = ["order_detail_id", "id", "user_id", "ts_ms", "time_period", "price_range"]


def load_order_scores(
    spark: SparkSession,
    folder: str,
    work_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Land the order scores as files, stream them into the warehouse table
    in micro-batches, and return the table's rows.

    ``work_dir`` holds the landed scores, the stream checkpoint and the
    table; by default it is a fresh folder below ``spark.checkpoint.dir``.
    """
    root = work_dir or f"{checkpoint_root(spark)}/warehouse_append/{uuid.uuid4().hex}"
    landed = f"{root}/order_scores"
    order_score_build(spark, folder).write.mode("append").parquet(landed)
    query = run_warehouse_append(
        spark, landed, f"{root}/warehouse", f"{root}/checkpoint", max_files_per_trigger=max_files_per_trigger
    )
    query.awaitTermination()
    return spark.read.parquet(f"{root}/warehouse").select(*WAREHOUSE_COLUMNS)


def warehouse_append(spark: SparkSession, folder: str) -> DataFrame:
    return load_order_scores(spark, folder)
