"""Database change envelopes.

Every table of the shop database arrives on one change stream.  An envelope
is ``{change_seq, op, ts_ms, before, after, source{db, table, ...}}`` where
``before``/``after`` are JSON row images kept as text.  Jobs filter on
``source.table`` first -- a nested-column predicate the Parquet scan can use --
and parse only the row images of the tables they need, with a schema per
table.  Every field is read as text and the job casts what it needs.  Where a
number's spelling counts (``584.00``), ``quote_numbers`` keeps it.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.sources.tables import read_table, stream_table

# Fields read from each table's row image.
ROW_FIELDS: dict[str, tuple[str, ...]] = {
    "user_info": (
        "id", "login_name", "nick_name", "name", "phone_num", "email",
        "user_level", "birthday", "gender", "create_time", "operate_time",
    ),
    "user_info_sup_msg": (
        "uid", "gender", "height", "unit_height", "weight", "unit_weight",
        "create_ts",
    ),
    "order_info": (
        "id", "consignee", "consignee_tel", "total_amount", "order_status",
        "user_id", "payment_way", "delivery_address", "order_comment",
        "trade_body", "create_time", "operate_time", "province_id",
        "activity_reduce_amount", "coupon_reduce_amount",
        "original_total_amount",
    ),
    "order_detail": (
        "id", "order_id", "sku_id", "sku_name", "order_price", "sku_num",
        "create_time", "split_total_amount", "split_activity_amount",
        "split_coupon_amount",
    ),
    "cart_info": (
        "id", "user_id", "sku_id", "cart_price", "sku_num", "sku_name",
        "is_checked", "create_time", "operate_time", "is_ordered",
        "source_type",
    ),
    "comment_info": (
        "id", "user_id", "nick_name", "sku_id", "spu_id", "order_id",
        "appraise", "comment_txt", "create_time",
    ),
    "sku_info": (
        "id", "spu_id", "price", "tm_id", "category3_id", "sku_name", "is_sale",
    ),
    "base_trademark": ("id", "tm_name"),
    "base_category1": ("id", "name"),
    "base_category2": ("id", "name", "category1_id"),
    "base_category3": ("id", "name", "category2_id"),
}

UPSERT_OPS = ("r", "c", "u")
CORRUPT = "_corrupt_record"


def read_changes(
    spark: SparkSession, folder: str, tables: Iterable[str] | None = None
) -> DataFrame:
    """The change stream as a batch table, optionally restricted to tables."""
    df = read_table(spark, folder, "db_changes")
    return only_tables(df, tables)


def stream_changes(
    spark: SparkSession,
    folder: str,
    tables: Iterable[str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    df = stream_table(spark, folder, "db_changes", max_files_per_trigger)
    return only_tables(df, tables)


def only_tables(df: DataFrame, tables: Iterable[str] | None) -> DataFrame:
    if tables is None:
        return df
    tables = list(tables)
    return df.where(F.col("source.table").isin(tables))


def unique_changes(df: DataFrame) -> DataFrame:
    """One row per change: envelopes sharing a ``change_seq`` are redeliveries.

    ``df`` must carry ``change_seq`` and only values derived from the
    envelope; copies then agree in every column, so distinct rows are
    distinct changes.  Applied after projecting to the needed columns, the
    hash aggregation keys on those few columns instead of whole envelopes.
    """
    return df.distinct()


def image_schema(fields: Sequence[str]) -> str:
    cols = ", ".join(f"`{name}`: string" for name in fields)
    return f"struct<{cols}, `{CORRUPT}`: string>"


def parse_image(text: Column, fields: Sequence[str]) -> Column:
    """Parse a JSON row image into a struct of text fields.

    Text that is not a JSON object yields a struct whose ``_corrupt_record``
    holds the text; use :func:`image_parsed` to test for success.
    """
    return F.from_json(
        text, image_schema(fields), {"columnNameOfCorruptRecord": CORRUPT}
    )


def image_parsed(img: Column) -> Column:
    return img.isNotNull() & img[CORRUPT].isNull()


def row_image_text(op: Column | None = None) -> Column:
    """``after``, or ``before`` for deletes."""
    op = F.col("op") if op is None else op
    return F.when(op == "d", F.col("before")).otherwise(F.col("after"))


def quote_numbers(text: Column) -> Column:
    """The text of a flat JSON object with its numbers as strings, spelled as
    they are.  A key follows a brace or comma, and quotes inside strings are
    escaped, so text that looks like a pair is left alone."""
    pair = r'([{,]\s*"(?:[^"\\]|\\.)*+"\s*:\s*)(-?[0-9][0-9.eE+-]*+)'
    return F.regexp_replace(text, pair, '$1"$2"')


def table_rows(
    df: DataFrame,
    table: str,
    ops: Sequence[str] | None = UPSERT_OPS,
    key: str | None = "id",
    fields: Sequence[str] | None = None,
) -> DataFrame:
    """Envelopes of one table whose row image parses, with the image as ``img``.

    The image is ``after`` for r/c/u and ``before`` for d; ``ops=None`` keeps
    every operation.  With ``key`` set,
    rows whose key is null or empty are dropped.  Output columns:
    ``change_seq, op, ts_ms, before, after, img``.
    """
    fields = tuple(fields or ROW_FIELDS[table])
    cond = F.col("source.table") == table
    if ops is not None:
        cond = cond & F.col("op").isin(list(ops))
    out = (
        df.where(cond)
        .select(
            "change_seq", "op", "ts_ms", "before", "after",
            parse_image(row_image_text(), fields).alias("img"),
        )
        .where(image_parsed(F.col("img")))
    )
    if key is not None:
        k = F.col("img")[key]
        out = out.where(k.isNotNull() & (k != ""))
    return out


def money(text: Column) -> Column:
    """Decimal amount from its text; empty or malformed text gives null."""
    return text.try_cast("decimal(16,2)")


def as_long(text: Column) -> Column:
    return text.try_cast("bigint")
