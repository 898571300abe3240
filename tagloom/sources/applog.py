"""App log lines as landed from the log topic.

A line's payload should be one JSON object
``{common, page | start, displays?, actions?, err?, ts}``.  Each payload is
parsed once into a VARIANT; classification and field access read from it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.sources.tables import read_table, stream_table

COMMON_FIELDS = ("ar", "uid", "os", "ch", "is_new", "md", "mid", "vc", "ba", "sid")

NULL_PAYLOAD = "null_payload"
NOT_OBJECT = "not_object"
NO_COMMON = "no_common"
NO_TS = "no_ts"
CLEAN = "clean"

_NUMERIC_SCHEMA = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)"


def read_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "app_log")


def stream_log(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    return stream_table(spark, folder, "app_log", max_files_per_trigger)


def vget(path: str, type_: str | None = None) -> Column:
    """Field of the parsed payload ``v``; missing paths or bad casts give null."""
    if type_ is None:
        return F.expr(f"try_variant_get(v, '{path}')")
    return F.expr(f"try_variant_get(v, '{path}', '{type_}')")


def present(path: str) -> Column:
    """The key exists and is not JSON null."""
    val = vget(path)
    return val.isNotNull() & ~F.expr(f"is_variant_null(try_variant_get(v, '{path}'))")


def parse_payload(df: DataFrame) -> DataFrame:
    """Add ``v``, the payload parsed into a VARIANT.

    The parse is emitted by a generator.  Filters written later on fields of
    ``v`` are then evaluated above it: pushed through a plain projection,
    Catalyst would inline the parse into the filter and parse every payload
    twice (and below a repartition, in fewer tasks).
    """
    parsed = F.struct(F.expr("try_parse_json(payload)").alias("v"))
    return df.select("*", F.inline(F.array(parsed)))


def with_status(df: DataFrame) -> DataFrame:
    """Add ``v`` (parsed payload), ``status`` and ``ts`` (BIGINT, clean lines).

    Status is the first that applies: null_payload, not_object (not a JSON
    object), no_common (no object ``common``), no_ts (``ts`` absent, or neither
    a number nor a digit string), clean.
    """
    df = parse_payload(df)
    is_object = F.col("v").isNotNull() & F.col("payload").rlike(r"^\s*\{")
    common_schema = F.expr("schema_of_variant(try_variant_get(v, '$.common'))")
    ts_schema = F.expr("schema_of_variant(try_variant_get(v, '$.ts'))")
    ts_text = vget("$.ts", "string")
    ts_ok = ts_schema.rlike(_NUMERIC_SCHEMA) | (
        (ts_schema == "STRING") & ts_text.rlike(r"^[0-9]+$")
    )
    status = (
        F.when(F.col("payload").isNull(), NULL_PAYLOAD)
        .when(~is_object, NOT_OBJECT)
        .when(F.coalesce(~common_schema.startswith("OBJECT"), F.lit(True)), NO_COMMON)
        .when(F.coalesce(~ts_ok, F.lit(True)), NO_TS)
        .otherwise(CLEAN)
    )
    ts = F.when(status == CLEAN, vget("$.ts", "bigint"))
    return df.withColumn("status", status).withColumn("ts", ts)


def common_field(name: str) -> Column:
    return vget(f"$.common.{name}", "string")


def clean_lines(df: DataFrame, fields: Iterable[str] = COMMON_FIELDS) -> DataFrame:
    """Clean lines with ``common`` fields as top-level text columns.

    Keeps ``log_offset``, ``ts``, ``v`` and adds ``page_id``, ``page_item``,
    ``page_item_type``, ``during_time`` and presence flags ``has_err``,
    ``has_start``.
    """
    out = with_status(df).where(F.col("status") == CLEAN)
    cols = [F.col("log_offset"), F.col("ts"), F.col("v")]
    cols += [common_field(f).alias(f) for f in fields]
    cols += [
        vget("$.page.page_id", "string").alias("page_id"),
        vget("$.page.item", "string").alias("page_item"),
        vget("$.page.item_type", "string").alias("page_item_type"),
        vget("$.page.during_time", "bigint").alias("during_time"),
        present("$.err").alias("has_err"),
        present("$.start").alias("has_start"),
    ]
    return out.select(*cols)
