"""Windowed trade summaries from the change stream.

Windows are tumbling, aligned to local midnight at the business offset
(UTC+8), one day long by default.  Sums run as partial aggregations before
the shuffle, so a hot sku or province is pre-reduced on every map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.calendar import DEFAULT_OFFSET_HOURS, window_start_ms, window_texts
from tagloom.sources.changes import money, read_changes, table_rows, unique_changes
from tagloom.sources.tables import read_table

AMOUNT_TYPE = "decimal(18,2)"


def cart_add_counts(
    envelopes: DataFrame, length: str = "1 day", offset_hours: int = DEFAULT_OFFSET_HOURS
) -> DataFrame:
    adds = table_rows(envelopes, "cart_info", ops=("c",), key=None).where(
        F.col("img.user_id").isNotNull()
    )
    per = adds.select(
        window_start_ms(F.col("ts_ms"), length, offset_hours).alias("w"),
        F.col("img.user_id").alias("user_id"),
    ).groupBy("w").agg(F.count_distinct("user_id").alias("cart_add_uu_ct"))
    return per.select(*window_texts(F.col("w"), length, offset_hours), "cart_add_uu_ct")


def cart_add_users(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users adding to cart per window."""
    return cart_add_counts(read_changes(spark, folder, ["cart_info"]))


def province_order_totals(
    envelopes: DataFrame,
    provinces: DataFrame,
    length: str = "1 day",
    offset_hours: int = DEFAULT_OFFSET_HOURS,
) -> DataFrame:
    """Orders and amounts per window and province, each order once."""
    orders = table_rows(envelopes, "order_info", ops=("c",), key="id").select(
        window_start_ms(F.col("ts_ms"), length, offset_hours).alias("w"),
        F.col("img.province_id").try_cast("bigint").alias("province_id"),
        F.col("img.id").alias("order_id"),
        money(F.col("img.total_amount")).alias("amount"),
    )
    # Each order once per (window, province), then totals.
    once = orders.groupBy("w", "province_id", "order_id").agg(F.max("amount").alias("amount"))
    totals = once.groupBy("w", "province_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(AMOUNT_TYPE).alias("order_amount"),
    )
    names = provinces.select(F.col("id").alias("__pid"), F.col("name").alias("province_name"))
    return totals.join(names, F.col("province_id") == F.col("__pid"), "left").select(
        *window_texts(F.col("w"), length, offset_hours),
        "province_id", "province_name", "order_count", "order_amount",
    )


def province_orders(spark: SparkSession, folder: str) -> DataFrame:
    return province_order_totals(
        read_changes(spark, folder, ["order_info"]), read_table(spark, folder, "base_province")
    )


def province_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Total order amount per province name over all windows."""
    return province_orders(spark, folder).groupBy("province_name").agg(
        F.sum("order_amount").cast(AMOUNT_TYPE).alias("order_amount")
    )


def sku_order_totals(
    envelopes: DataFrame,
    sku: DataFrame,
    spu: DataFrame,
    brand: DataFrame,
    c1: DataFrame,
    c2: DataFrame,
    c3: DataFrame,
    length: str = "1 day",
    offset_hours: int = DEFAULT_OFFSET_HOURS,
) -> DataFrame:
    """Amounts per window and sku with spu, brand and category names attached."""
    lines = table_rows(envelopes, "order_detail", ops=("c",), key="id").where(
        F.col("img.sku_id").isNotNull() & (F.col("img.sku_id") != "")
    )
    lines = unique_changes(lines.select(
        "change_seq",
        window_start_ms(F.col("ts_ms"), length, offset_hours).alias("w"),
        F.col("img.sku_id").try_cast("bigint").alias("sku_id"),
        (money(F.col("img.order_price")) * F.col("img.sku_num").try_cast("bigint")).alias("orig"),
        money(F.col("img.split_activity_amount")).alias("act"),
        money(F.col("img.split_coupon_amount")).alias("cou"),
        money(F.col("img.split_total_amount")).alias("tot"),
    ))
    totals = lines.groupBy("w", "sku_id").agg(
        F.sum("orig").cast(AMOUNT_TYPE).alias("original_amount"),
        F.sum("act").cast(AMOUNT_TYPE).alias("activity_reduce_amount"),
        F.sum("cou").cast(AMOUNT_TYPE).alias("coupon_reduce_amount"),
        F.sum("tot").cast(AMOUNT_TYPE).alias("order_amount"),
    )
    sku_d = sku.select(F.col("id").alias("sku_id"), "sku_name", "spu_id", "tm_id", "category3_id")
    spu_d = spu.select(F.col("id").alias("spu_id"), "spu_name")
    brand_d = brand.select(F.col("id").alias("tm_id"), "tm_name")
    c3_d = c3.select(F.col("id").alias("category3_id"), F.col("name").alias("category3_name"),
                     F.col("category2_id"))
    c2_d = c2.select(F.col("id").alias("category2_id"), F.col("name").alias("category2_name"),
                     F.col("category1_id"))
    c1_d = c1.select(F.col("id").alias("category1_id"), F.col("name").alias("category1_name"))
    out = (
        totals.join(sku_d, "sku_id", "left")
        .join(spu_d, "spu_id", "left")
        .join(brand_d, "tm_id", "left")
        .join(c3_d, "category3_id", "left")
        .join(c2_d, "category2_id", "left")
        .join(c1_d, "category1_id", "left")
    )
    return out.select(
        *window_texts(F.col("w"), length, offset_hours),
        "sku_id", "sku_name", "spu_id", "spu_name", "tm_id", "tm_name",
        "category1_id", "category1_name", "category2_id", "category2_name",
        "category3_id", "category3_name",
        "original_amount", "activity_reduce_amount", "coupon_reduce_amount", "order_amount",
    )


def sku_orders(spark: SparkSession, folder: str) -> DataFrame:
    return sku_order_totals(
        read_changes(spark, folder, ["order_detail"]),
        *[read_table(spark, folder, t) for t in (
            "sku_info", "spu_info", "base_trademark",
            "base_category1", "base_category2", "base_category3")],
    )


# ---------------------------------------------------------------- DuckDB statements
# One-day windows at UTC+8: local start = floor((ts_ms + 8 h) / 1 day) * 1 day.

_WINDOW_TEXTS = """
       strftime(epoch_ms(w), '%Y-%m-%d %H:%M:%S') AS stt,
       strftime(epoch_ms(w + 86400000), '%Y-%m-%d %H:%M:%S') AS edt,
       strftime(epoch_ms(w), '%Y-%m-%d') AS cur_date"""

CART_ADD_USERS_SQL = f"""
WITH a AS (
  SELECT ((ts_ms + 28800000) // 86400000) * 86400000 AS w,
         json_extract_string(after, '$.user_id') AS user_id
  FROM db_changes
  WHERE source['table'] = 'cart_info' AND op = 'c'
    AND (CASE WHEN json_valid(after) THEN json_type(after) END) = 'OBJECT'
)
SELECT {_WINDOW_TEXTS}, count(DISTINCT user_id) AS cart_add_uu_ct
FROM a WHERE user_id IS NOT NULL GROUP BY w
"""

PROVINCE_ORDERS_SQL = f"""
WITH o AS (
  SELECT ((ts_ms + 28800000) // 86400000) * 86400000 AS w,
         TRY_CAST(json_extract_string(after, '$.province_id') AS BIGINT) AS province_id,
         json_extract_string(after, '$.id') AS order_id,
         TRY_CAST(json_extract_string(after, '$.total_amount') AS DECIMAL(16,2)) AS amount
  FROM db_changes
  WHERE source['table'] = 'order_info' AND op = 'c'
    AND (CASE WHEN json_valid(after) THEN json_type(after) END) = 'OBJECT'
), once AS (
  SELECT w, province_id, order_id, max(amount) AS amount
  FROM o WHERE order_id IS NOT NULL AND order_id <> ''
  GROUP BY w, province_id, order_id
), t AS (
  SELECT w, province_id, count(*) AS order_count,
         CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS order_amount
  FROM once GROUP BY w, province_id
)
SELECT {_WINDOW_TEXTS}, t.province_id, p.name AS province_name, order_count, order_amount
FROM t LEFT JOIN base_province p ON p.id = t.province_id
"""

PROVINCE_AMOUNT_SQL = f"""
SELECT province_name, CAST(sum(order_amount) AS DECIMAL(18,2)) AS order_amount
FROM ({PROVINCE_ORDERS_SQL}) po GROUP BY province_name
"""

SKU_ORDERS_SQL = f"""
WITH l AS (
  SELECT DISTINCT ON (change_seq)
         ((ts_ms + 28800000) // 86400000) * 86400000 AS w,
         TRY_CAST(json_extract_string(after, '$.sku_id') AS BIGINT) AS sku_id,
         TRY_CAST(json_extract_string(after, '$.order_price') AS DECIMAL(16,2))
           * TRY_CAST(json_extract_string(after, '$.sku_num') AS BIGINT) AS orig,
         TRY_CAST(json_extract_string(after, '$.split_activity_amount') AS DECIMAL(16,2)) AS act,
         TRY_CAST(json_extract_string(after, '$.split_coupon_amount') AS DECIMAL(16,2)) AS cou,
         TRY_CAST(json_extract_string(after, '$.split_total_amount') AS DECIMAL(16,2)) AS tot
  FROM db_changes
  WHERE source['table'] = 'order_detail' AND op = 'c'
    AND (CASE WHEN json_valid(after) THEN json_type(after) END) = 'OBJECT'
    AND json_extract_string(after, '$.id') <> ''
    AND json_extract_string(after, '$.sku_id') <> ''
), t AS (
  SELECT w, sku_id, CAST(sum(orig) AS DECIMAL(18,2)) AS original_amount,
         CAST(sum(act) AS DECIMAL(18,2)) AS activity_reduce_amount,
         CAST(sum(cou) AS DECIMAL(18,2)) AS coupon_reduce_amount,
         CAST(sum(tot) AS DECIMAL(18,2)) AS order_amount
  FROM l GROUP BY w, sku_id
)
SELECT {_WINDOW_TEXTS}, t.sku_id, s.sku_name, s.spu_id, p.spu_name, s.tm_id, b.tm_name,
       c2.category1_id, c1.name AS category1_name, c3.category2_id, c2.name AS category2_name,
       s.category3_id, c3.name AS category3_name,
       original_amount, activity_reduce_amount, coupon_reduce_amount, order_amount
FROM t
LEFT JOIN sku_info s ON s.id = t.sku_id
LEFT JOIN spu_info p ON p.id = s.spu_id
LEFT JOIN base_trademark b ON b.id = s.tm_id
LEFT JOIN base_category3 c3 ON c3.id = s.category3_id
LEFT JOIN base_category2 c2 ON c2.id = c3.category2_id
LEFT JOIN base_category1 c1 ON c1.id = c2.category1_id
"""
