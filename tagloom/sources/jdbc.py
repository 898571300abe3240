"""Dimension rows from a relational database over JDBC."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession


def camel_case(name: str) -> str:
    """``category3_id`` -> ``category3Id``."""
    return re.sub(r"_([a-z0-9])", lambda m: m.group(1).upper(), name)


def read_jdbc_query(
    spark: SparkSession,
    url: str,
    query: str,
    properties: dict[str, str] | None = None,
    camel: bool = False,
) -> DataFrame:
    """Rows of a SQL query run by the database (joins can be pushed there).

    Column aliases of the query are kept; ``camel`` renames snake_case
    columns to camelCase.
    """
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    df = reader.load()
    if camel:
        df = df.toDF(*[camel_case(c) for c in df.columns])
    return df
