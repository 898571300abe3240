"""Dimension jobs: keyed upserts from the change stream, routing rules,
catalog and sku dimensions, and dictionary lookups.

Dimension snapshots are small and fixed in size; they are joined without
hints so that Spark broadcasts them when its size estimate is below
``spark.sql.autoBroadcastJoinThreshold`` and falls back to a shuffle join
otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.operators.keyed import fold_upserts, pick_per_key
from tagloom.plans.cdc import current_rows
from tagloom.sources.changes import (
    UPSERT_OPS,
    parse_image,
    quote_numbers,
    read_changes,
    row_image_text,
    table_rows,
    unique_changes,
)
from tagloom.sources.tables import read_table

SKU_FIELDS = ("spu_id", "price", "tm_id", "category3_id", "sku_name", "is_sale")
SKU_TYPES = {
    "id": "bigint", "spu_id": "bigint", "price": "decimal(16,2)", "tm_id": "bigint",
    "category3_id": "bigint", "sku_name": "string", "is_sale": "int",
}


# ---------------------------------------------------------------- sku upserts

def sku_changes(envelopes: DataFrame) -> DataFrame:
    return table_rows(envelopes, "sku_info", ops=None, key="id").select(
        F.col("img.id").alias("id"), "op", "ts_ms", "change_seq",
        *[F.col(f"img.{f}").alias(f) for f in SKU_FIELDS],
    )


def fold_sku_changes(envelopes: DataFrame) -> DataFrame:
    """Current sku dimension from sku change events."""
    return fold_sku_rows(sku_changes(envelopes))


def fold_sku_rows(skus: DataFrame) -> DataFrame:
    """The sku dimension after all changes, in (ts_ms, change_seq) order.

    A delete removes the sku; other changes set every field that is neither
    null nor empty and keep the old cell otherwise.
    """
    folded = fold_upserts(
        skus, ["id"], ["ts_ms", "change_seq"], SKU_FIELDS, extra_last=["ts_ms"]
    )
    return folded.select(
        *[F.col(c).try_cast(t).alias(c) for c, t in SKU_TYPES.items()],
        F.col("ts_ms"),
    )


def dimension_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return fold_sku_changes(read_changes(spark, folder, ["sku_info"]))


def ordered_sku_ids(envelopes: DataFrame) -> DataFrame:
    """Distinct integer sku ids on order lines (r/c/u, parsable after)."""
    lines = table_rows(envelopes, "order_detail", ops=UPSERT_OPS, key=None)
    return lines.select(F.col("img.sku_id").try_cast("bigint").alias("id")).where(
        F.col("id").isNotNull()
    ).distinct()


def dimension_read(spark: SparkSession, folder: str) -> DataFrame:
    """Current sku dimension rows of every sku that appears on an order line."""
    changes = read_changes(spark, folder, ["sku_info", "order_detail"])
    dim = fold_sku_changes(changes)
    return dim.join(ordered_sku_ids(changes), on="id", how="left_semi")


def first_dimension_rows(dim: DataFrame, key: str, n: int) -> DataFrame:
    """The ``n`` rows with the smallest keys (a keyed scan with a limit)."""
    return dim.orderBy(key).limit(n)


# ---------------------------------------------------------------- routing rules

def _rule_columns(text: Column) -> Column:
    names = F.transform(F.split(text, ","), lambda x: F.trim(x))
    return F.filter(names, lambda x: x != "")


def active_rules(rules: DataFrame, kind: str, keys: list[str]) -> DataFrame:
    """The rule with the largest rule_id per key, unless it is withdrawn (op d)."""
    latest = pick_per_key(
        rules.where(F.col("rule_kind") == kind), keys, ["rule_id"], latest=True
    )
    return latest.where(F.col("op") != "d").withColumn(
        "columns", _rule_columns(F.col("sink_columns"))
    )


DIMENSION_CELLS = ("sink_table string, sink_family string, row_key string, op string, ts_ms bigint, "
                   "change_seq bigint, column_name string, value string")


def routed_dimension_cells(envelopes: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per (routed dimension change, ruled column), deletes included."""
    dim_rules = active_rules(rules, "dim", ["source_table"]).select(
        F.col("source_table").alias("__table"), "sink_table", "sink_family", "sink_row_key", "columns",
    )
    image = F.from_json(quote_numbers(row_image_text()), "map<string,string>")
    routed = (
        envelopes.join(dim_rules, F.col("source.table") == F.col("__table"), "inner")
        .select("sink_table", "sink_family", "sink_row_key", "columns", "op", "ts_ms", "change_seq",
                image.alias("img"))
        .where(F.col("img").isNotNull())
        .withColumn("row_key", F.try_element_at(F.col("img"), F.col("sink_row_key")))
        .where(F.col("row_key").isNotNull() & (F.col("row_key") != ""))
    )
    return routed.select(
        "sink_table", "sink_family", "row_key", "op", "ts_ms", "change_seq",
        F.explode("columns").alias("column_name"), "img",
    ).withColumn("value", F.try_element_at(F.col("img"), F.col("column_name"))).drop("img")


def fold_dimension_cells(cells: DataFrame) -> DataFrame:
    """Cells present after all changes, in (ts_ms, change_seq) order."""
    folded = fold_upserts(
        cells, ["sink_table", "row_key", "column_name"], ["ts_ms", "change_seq"], ["value"])
    return folded.where(F.col("value").isNotNull()).select(
        "sink_table", "row_key", "column_name", "value"
    )


def sync_dimension_cells(envelopes: DataFrame, rules: DataFrame) -> DataFrame:
    """Cells of keyed dimension tables after applying all routed changes."""
    return fold_dimension_cells(routed_dimension_cells(envelopes, rules))


def dimension_sync(spark: SparkSession, folder: str) -> DataFrame:
    rules = read_table(spark, folder, "table_process")
    return sync_dimension_cells(read_changes(spark, folder), rules)


_SOURCE_TYPE_OPS = {"insert": "c", "update": "u"}


def routed_fact_cells(envelopes: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per (matching change, ruled column) of fact routing rules."""
    type_op = F.create_map(*[F.lit(x) for kv in _SOURCE_TYPE_OPS.items() for x in kv])
    fact_rules = active_rules(rules, "dwd", ["source_table", "source_type"]).select(
        F.col("source_table").alias("__table"),
        F.try_element_at(type_op, F.col("source_type")).alias("__op"),
        "sink_table", "columns",
    ).where(F.col("__op").isNotNull())
    matched = unique_changes(
        envelopes.where(F.col("op").isin(list(_SOURCE_TYPE_OPS.values())))
        .join(
            fact_rules,
            (F.col("source.table") == F.col("__table")) & (F.col("op") == F.col("__op")),
            "inner",
        )
        .select("sink_table", "change_seq", "columns", "after")
    ).select("sink_table", "change_seq", "columns",
             F.from_json(quote_numbers(F.col("after")), "map<string,string>").alias("img")).where(
        F.col("img").isNotNull())
    return matched.select(
        "sink_table", "change_seq", F.explode("columns").alias("column_name"), "img"
    ).select(
        "sink_table", "change_seq", "column_name",
        F.try_element_at(F.col("img"), F.col("column_name")).alias("value"),
    )


def fact_route_write(spark: SparkSession, folder: str) -> DataFrame:
    rules = read_table(spark, folder, "table_process")
    return routed_fact_cells(read_changes(spark, folder), rules)


def fact_records(cells: DataFrame) -> DataFrame:
    """``sink_table, change_seq, record`` with one JSON object per routed change."""
    return cells.groupBy("sink_table", "change_seq").agg(
        F.to_json(F.map_from_entries(F.collect_list(
            F.struct("column_name", "value")
        ))).alias("record")
    )


# ---------------------------------------------------------------- snapshots

def category_hierarchy(c1: DataFrame, c2: DataFrame, c3: DataFrame) -> DataFrame:
    """Level-3 categories with their parent and grandparent names."""
    return (
        c3.select(F.col("id"), F.col("name").alias("b3name"), F.col("category2_id"))
        .join(c2.select(F.col("id").alias("category2_id"), F.col("name").alias("b2name"),
                        F.col("category1_id")), "category2_id", "inner")
        .join(c1.select(F.col("id").alias("category1_id"), F.col("name").alias("b1name")),
              "category1_id", "inner")
        .select("id", "b3name", "b2name", "b1name")
    )


def read_category_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    return category_hierarchy(
        read_table(spark, folder, "base_category1"),
        read_table(spark, folder, "base_category2"),
        read_table(spark, folder, "base_category3"),
    )


def category_dim_table(spark: SparkSession, folder: str) -> DataFrame:
    """Three-level category dimension; ``sinks.save_catalog_table`` stores it."""
    return read_category_hierarchy(spark, folder)


def spu_sku_dimension(sku: DataFrame, spu: DataFrame, brand: DataFrame) -> DataFrame:
    """Sku dimension whose brand and category come from the sku's spu."""
    return (
        sku.select(F.col("id").alias("skuid"), F.col("spu_id"))
        .join(spu.select(F.col("id").alias("spu_id"), F.col("category3_id").alias("c3id"),
                         F.col("tm_id")), "spu_id", "inner")
        .join(brand.select(F.col("id").alias("tm_id"), F.col("tm_name").alias("tname")),
              "tm_id", "inner")
        .select("skuid", F.col("spu_id").alias("spuid"), "c3id", "tname", "tm_id")
    )


def sku_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return spu_sku_dimension(
        read_table(spark, folder, "sku_info"),
        read_table(spark, folder, "spu_info"),
        read_table(spark, folder, "base_trademark"),
    ).drop("tm_id")


# ---------------------------------------------------------------- dictionary

def dictionary_name(code: Column, dic: DataFrame, alias: str) -> tuple[Column, DataFrame]:
    """Join key and dictionary frame for naming ``code`` by its MD5 row key."""
    key = F.md5(code.cast("string"))
    return key, dic.select(F.col("row_key").alias(f"__k_{alias}"),
                           F.col("dic_name").alias(alias))


def appraisal_names(comments: DataFrame, dic: DataFrame) -> DataFrame:
    key, names = dictionary_name(F.col("appraise"), dic, "__name")
    return (
        comments.withColumn("__key", key)
        .join(names, F.col("__key") == F.col("__k___name"), "left")
        .select(
            "change_seq", "id", "appraise",
            F.when(F.col("appraise").isNull(), F.lit("N/A"))
            .otherwise(F.coalesce(F.col("__name"), F.lit("N/A"))).alias("appraise_name"),
        )
    )


def dictionary_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each comment change with the dictionary name of its appraisal code."""
    comments = unique_changes(
        table_rows(read_changes(spark, folder, ["comment_info"]), "comment_info", key=None)
        .select("change_seq", F.col("img.id").alias("id"),
                F.col("img.appraise").alias("appraise")))
    return appraisal_names(comments, read_table(spark, folder, "base_dic"))


ORDER_FIELDS = ("id", "user_id", "province_id", "order_status", "payment_way")


def enrich_orders(orders: DataFrame, provinces: DataFrame, dic: DataFrame) -> DataFrame:
    """Orders with province name and dictionary names of status and payment way."""
    img = parse_image(F.col("row_image"), ORDER_FIELDS)
    base = orders.select(
        img["id"].alias("id"),
        img["user_id"].alias("user_id"),
        img["province_id"].try_cast("bigint").alias("province_id"),
        img["order_status"].alias("order_status"),
        img["payment_way"].alias("payment_way"),
    )
    prov = provinces.select(F.col("id").alias("__pid"), F.col("name").alias("province_name"))
    status = dic.select(F.col("row_key").alias("__sk"), F.col("dic_name").alias("order_status_name"))
    payment = dic.select(F.col("row_key").alias("__wk"), F.col("dic_name").alias("payment_way_name"))
    return (
        base.join(prov, F.col("province_id") == F.col("__pid"), "left")
        .join(status, F.md5(F.col("order_status")) == F.col("__sk"), "left")
        .join(payment, F.md5(F.col("payment_way")) == F.col("__wk"), "left")
        .select("id", "user_id", "province_id", "province_name", "order_status",
                "order_status_name", "payment_way", "payment_way_name")
    )


def dimension_enrich(spark: SparkSession, folder: str) -> DataFrame:
    return enrich_orders(
        current_rows(spark, folder, "order_info"),
        read_table(spark, folder, "base_province"),
        read_table(spark, folder, "base_dic"),
    )


# ---------------------------------------------------------------- DuckDB statements

CATEGORY_HIERARCHY_SQL = """
SELECT c3.id, c3.name AS b3name, c2.name AS b2name, c1.name AS b1name
FROM base_category3 c3
JOIN base_category2 c2 ON c3.category2_id = c2.id
JOIN base_category1 c1 ON c2.category1_id = c1.id
"""

SPU_SKU_DIMENSION_SQL = """
SELECT s.id AS skuid, p.id AS spuid, p.category3_id AS c3id, t.tm_name AS tname
FROM sku_info s
JOIN spu_info p ON s.spu_id = p.id
JOIN base_trademark t ON p.tm_id = t.id
"""

APPRAISAL_NAMES_SQL = """
WITH c AS (
  SELECT DISTINCT ON (change_seq) change_seq,
         json_extract_string(after, '$.id') AS id,
         json_extract_string(after, '$.appraise') AS appraise
  FROM db_changes
  WHERE source['table'] = 'comment_info' AND op IN ('r', 'c', 'u')
    AND (CASE WHEN json_valid(after) THEN json_type(after) END) = 'OBJECT'
)
SELECT c.change_seq, c.id, c.appraise,
       CASE WHEN c.appraise IS NULL THEN 'N/A' ELSE coalesce(d.dic_name, 'N/A') END
         AS appraise_name
FROM c LEFT JOIN base_dic d ON d.row_key = md5(c.appraise)
"""

ENRICHED_ORDERS_SQL = """
WITH k AS (
  SELECT op, change_seq, ts_ms, after, CASE WHEN op = 'd' THEN before ELSE after END AS img
  FROM db_changes WHERE source['table'] = 'order_info'
), p AS (
  SELECT *, CASE WHEN (CASE WHEN json_valid(img) THEN json_type(img) END) = 'OBJECT'
                 THEN json_extract_string(img, '$.id') END AS id
  FROM k
), r AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts_ms DESC, change_seq DESC) AS rn
  FROM p WHERE id IS NOT NULL AND id <> ''
), o AS (
  SELECT id, json_extract_string(after, '$.user_id') AS user_id,
         TRY_CAST(json_extract_string(after, '$.province_id') AS BIGINT) AS province_id,
         json_extract_string(after, '$.order_status') AS order_status,
         json_extract_string(after, '$.payment_way') AS payment_way
  FROM r WHERE rn = 1 AND op <> 'd'
)
SELECT o.id, o.user_id, o.province_id, p.name AS province_name,
       o.order_status, s.dic_name AS order_status_name,
       o.payment_way, w.dic_name AS payment_way_name
FROM o
LEFT JOIN base_province p ON p.id = o.province_id
LEFT JOIN base_dic s ON s.row_key = md5(o.order_status)
LEFT JOIN base_dic w ON w.row_key = md5(o.payment_way)
"""
