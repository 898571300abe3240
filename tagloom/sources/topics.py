"""Topic connectors: read and write JSON text records.

With the Kafka connector on the classpath the ``kafka`` format is used (the
message value is the record text; keys are ignored).  Without it, a topic is
a folder of text files with one JSON record per line, which the same
functions read and write; that is what runs in environments without a
broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_topic(
    spark: SparkSession,
    topic: str,
    servers: str | None = None,
    streaming: bool = True,
    starting_offsets: str = "earliest",
) -> DataFrame:
    """Records of a topic as ``value STRING``; null values are dropped.

    ``servers`` selects Kafka; otherwise ``topic`` is a folder of text files.
    """
    reader = spark.readStream if streaming else spark.read
    if servers:
        df = (reader.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .load()
              .select(F.col("value").cast("string").alias("value")))
    else:
        df = reader.format("text").load(topic)
    return df.where(F.col("value").isNotNull())


def to_records(df: DataFrame) -> DataFrame:
    """One JSON object per row, as ``value``."""
    return df.select(F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("value"))


def write_topic(df: DataFrame, topic: str, servers: str | None = None) -> None:
    """Write each row as one JSON record (batch)."""
    records = to_records(df)
    if servers:
        (records.write.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("topic", topic).save())
    else:
        records.write.mode("append").text(topic)


def write_routed(df: DataFrame, topic_col: str, base: str, servers: str | None = None) -> None:
    """Write each row to the topic named in ``topic_col`` (batch).

    Kafka takes the target from a ``topic`` column; the file form writes one
    folder per topic below ``base``.
    """
    payload = [c for c in df.columns if c != topic_col]
    records = df.select(
        F.col(topic_col).alias("topic"),
        F.to_json(F.struct(*[F.col(c) for c in payload])).alias("value"),
    )
    if servers:
        records.write.format("kafka").option("kafka.bootstrap.servers", servers).save()
    else:
        records.write.mode("append").partitionBy("topic").text(base)


def print_stream(df: DataFrame, checkpoint: str, truncate: bool = False):
    """Print each micro-batch of a streaming frame as JSON records (console sink)."""
    return (to_records(df).writeStream.format("console").option("truncate", str(truncate).lower())
            .option("checkpointLocation", checkpoint).start())
