"""How far every order has come: one row per order with the time of each step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.calendar import local_date
from tagloom.sources.changes import as_long, read_changes, table_rows

# Order status codes of the shop, by the column that keeps when they were reached.
STEPS = {"paid_ts": "1002", "cancelled_ts": "1003", "shipped_ts": "1004", "done_ts": "1006"}
STATE = ("id string, latest struct<ts_ms: bigint, change_seq: bigint, user_id: string, order_status: string, create_time: bigint>, "
         + ", ".join(f"{c} bigint" for c in STEPS))


def order_states(envelopes: DataFrame) -> DataFrame:
    """What some changes tell about each order: its latest version, and the
    first time of each step."""
    img = F.col("img")
    rows = table_rows(envelopes, "order_info").select(
        img["id"].alias("id"), F.struct("ts_ms", "change_seq", img["user_id"].alias("user_id"), img["order_status"].alias("order_status"),
                                        as_long(img["create_time"]).alias("create_time")).alias("latest"),
        *(F.when(img["order_status"] == code, F.col("ts_ms")).alias(c) for c, code in STEPS.items()))
    return merge_states(rows)


def merge_states(states: DataFrame) -> DataFrame:
    """One state per order.  States can be merged in any order, and repeatedly."""
    return states.groupBy("id").agg(F.max("latest").alias("latest"), *(F.min(c).alias(c) for c in STEPS))


def order_day(latest: str = "latest"):
    """``yyyyMMdd`` of the day on which the order was made, null if unknown."""
    return F.date_format(local_date(F.col(latest)["create_time"]), "yyyyMMdd")


def lifecycle_rows(states: DataFrame) -> DataFrame:
    return merge_states(states).select(
        "id", "latest.user_id", order_day().alias("dt"), "latest.order_status", "latest.create_time", *STEPS)


def order_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Every order through payment, shipping, completion or cancellation."""
    return lifecycle_rows(order_states(read_changes(spark, folder, ["order_info"])))


LIFECYCLE_SQL = """
WITH v AS (
  SELECT DISTINCT change_seq, ts_ms, json_extract_string(after, '$.id') AS id, json_extract_string(after, '$.user_id') AS user_id,
         json_extract_string(after, '$.order_status') AS status, CAST(json_extract_string(after, '$.create_time') AS BIGINT) AS made
  FROM db_changes WHERE source."table" = 'order_info' AND op IN ('r', 'c', 'u')
    AND (CASE WHEN json_valid(after) THEN json_type(after) END) = 'OBJECT' AND json_extract_string(after, '$.id') <> ''
), o AS (
  SELECT id, max_by({'u': user_id, 's': status, 'm': made}, (ts_ms, change_seq)) AS l,
         min(ts_ms) FILTER (status = '1002') AS paid, min(ts_ms) FILTER (status = '1003') AS cancelled,
         min(ts_ms) FILTER (status = '1004') AS shipped, min(ts_ms) FILTER (status = '1006') AS done
  FROM v GROUP BY id
)
SELECT id, l.u, strftime(epoch_ms(l.m + 28800000), '%Y%m%d'), l.s, l.m, paid, cancelled, shipped, done FROM o
"""
