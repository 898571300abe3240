"""Product comments: the orders around them and sensitive-word flags."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.calendar import MS_PER_DAY
from tagloom.operators.band_join import band_join
from tagloom.plans.orders import order_headers
from tagloom.sources.changes import read_changes, table_rows, unique_changes

# Default sensitive-word list.
DEFAULT_WORDS = ["垃圾", "假货", "骗子", "差评"]


def comment_rows(envelopes: DataFrame, key: str | None = "id") -> DataFrame:
    """Comment changes (r/c/u, parsable after), once per change."""
    c = table_rows(envelopes, "comment_info", key=key)
    return unique_changes(c.select(
        "change_seq",
        F.col("img.id").alias("id"),
        F.col("img.user_id").alias("user_id"),
        F.col("img.sku_id").alias("sku_id"),
        F.col("img.order_id").alias("order_id"),
        F.col("img.appraise").alias("appraise"),
        F.col("img.comment_txt").alias("comment_txt"),
        F.col("ts_ms"),
    ))


def comments_with_orders(
    comments: DataFrame, headers: DataFrame, lo_ms: int = 0, hi_ms: int = 7 * MS_PER_DAY
) -> DataFrame:
    """Each comment with every order version captured ``lo..hi`` before it."""
    info = headers.select(*[F.col(c).alias(f"info_{c}") for c in (
        "id", "user_id", "province_id", "order_status", "total_amount", "create_time", "ts_ms")])
    joined = band_join(comments, info, ["order_id"], ["info_id"], "ts_ms", "info_ts_ms",
                       -hi_ms, -lo_ms)
    return joined.select(
        "id", "user_id", "sku_id", "order_id", "appraise", "comment_txt", "ts_ms",
        "info_id", "info_user_id", "info_province_id", "info_order_status",
        "info_total_amount", "info_create_time", "info_ts_ms",
    )


def comment_order_join(spark: SparkSession, folder: str) -> DataFrame:
    envelopes = read_changes(spark, folder, ["comment_info", "order_info"])
    return comments_with_orders(comment_rows(envelopes), order_headers(envelopes))


# ---------------------------------------------------------------- lexicon

def _latin_lower_table() -> dict[int, int]:
    """Upper-case Latin letters (basic and extended blocks) -> lower case."""
    table = {}
    for lo, hi in ((0x41, 0x5A), (0xC0, 0xDE), (0x100, 0x24F), (0x1E00, 0x1EFF)):
        for cp in range(lo, hi + 1):
            ch = chr(cp)
            low = ch.lower()
            if low != ch and len(low) == 1 and "LATIN" in unicodedata.name(ch, ""):
                table[cp] = ord(low)
    return table


def fold_text(text: str | None) -> str | None:
    """NFKC normal form with Latin letters lower-cased."""
    if text is None:
        return None
    return unicodedata.normalize("NFKC", text).translate(_latin_lower_table())


def fold_text_column(text: Column) -> Column:
    """:func:`fold_text` as an Arrow-batched pandas UDF.

    The function is built here, self-contained, so executors need nothing
    but the standard library to run it.
    """
    table = _latin_lower_table()

    def fold(texts: pd.Series) -> pd.Series:
        import unicodedata as ud
        return texts.map(lambda t: ud.normalize("NFKC", t).translate(table),
                         na_action="ignore")

    return F.pandas_udf(fold, "string")(text)


def flag_words(comments: DataFrame, words: Sequence[str] = DEFAULT_WORDS) -> DataFrame:
    """One row per (comment change, listed word found in its text).

    Only the text normalisation runs in Python (Arrow batches); matching is a
    substring test per listed word, JVM-side.
    """
    folded_words = [(w, fold_text(w)) for w in dict.fromkeys(words) if fold_text(w)]
    text = fold_text_column(F.col("comment_txt"))
    found = F.filter(
        F.array(*[F.struct(F.lit(w).alias("word"), F.lit(fw).alias("folded"))
                  for w, fw in folded_words]),
        lambda x: F.instr(F.col("__folded"), x["folded"]) > 0,
    )
    return (
        comments.where(F.col("comment_txt").isNotNull())
        .withColumn("__folded", text)
        .select("change_seq", "id", F.explode(found).alias("__w"))
        .select("change_seq", "id", F.col("__w.word").alias("word"))
    )


def lexicon_flags(spark: SparkSession, folder: str) -> DataFrame:
    comments = comment_rows(read_changes(spark, folder, ["comment_info"]), key=None)
    return flag_words(comments)


# ---------------------------------------------------------------- DuckDB statements

COMMENTS_WITH_ORDERS_SQL = """
WITH c AS (
  SELECT DISTINCT ON (change_seq) ts_ms, after FROM db_changes
  WHERE source['table'] = 'comment_info' AND op IN ('r', 'c', 'u')
    AND (CASE WHEN json_valid(after) THEN json_type(after) END) = 'OBJECT'
), o AS (
  SELECT DISTINCT ON (change_seq) ts_ms, after FROM db_changes
  WHERE source['table'] = 'order_info' AND op IN ('r', 'c', 'u')
    AND (CASE WHEN json_valid(after) THEN json_type(after) END) = 'OBJECT'
)
SELECT json_extract_string(c.after, '$.id') AS id,
       json_extract_string(c.after, '$.user_id') AS user_id,
       json_extract_string(c.after, '$.sku_id') AS sku_id,
       json_extract_string(c.after, '$.order_id') AS order_id,
       json_extract_string(c.after, '$.appraise') AS appraise,
       json_extract_string(c.after, '$.comment_txt') AS comment_txt,
       c.ts_ms,
       json_extract_string(o.after, '$.id') AS info_id,
       json_extract_string(o.after, '$.user_id') AS info_user_id,
       json_extract_string(o.after, '$.province_id') AS info_province_id,
       json_extract_string(o.after, '$.order_status') AS info_order_status,
       TRY_CAST(json_extract_string(o.after, '$.total_amount') AS DECIMAL(16,2))
         AS info_total_amount,
       TRY_CAST(json_extract_string(o.after, '$.create_time') AS BIGINT) AS info_create_time,
       o.ts_ms AS info_ts_ms
FROM c JOIN o
  ON json_extract_string(o.after, '$.id') = json_extract_string(c.after, '$.order_id')
 AND o.ts_ms BETWEEN c.ts_ms - 604800000 AND c.ts_ms
WHERE json_extract_string(c.after, '$.id') <> ''
  AND json_extract_string(o.after, '$.id') <> ''
"""
