"""From raw documents to tokens for training, in five stages.

Each stage is a function (spark, docs, folder) -> DataFrame that works on all
documents the one before has kept.  ``run`` writes the result of each stage as
Parquet and reads it again, so a lost executor costs no earlier stage.

Rows that share a ``doc_id`` count as one document and stay or go together; a
row without one is never named as a copy or a leak, and stays.  Further
columns of the documents pass through all stages but the last.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm import byte_bpe, decontamination, language, minhash, personal_data
from tagloom.llm.texts import free_name
from tagloom.session import checkpoint_root
from tagloom.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language can be told; null, empty and letterless texts go.

    Where no document has a ``lang`` to learn from, every text with a letter stays.
    """
    profiles = language.learn_profiles(docs)
    if not profiles:
        return docs.filter(F.col("text").rlike("\\p{L}"))
    found = free_name(docs, "language")
    told = language.identify(docs, profiles, result=found)
    unknown = F.col(f"{found}.lang_pred") == language.UNKNOWN
    if language.UNKNOWN in profiles:  # the corpus has a language of that name
        unknown = unknown & ~F.coalesce(F.col("text").rlike("\\p{L}"), F.lit(False))
    return told.filter(~unknown).drop(found)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates, that with the smallest id."""
    copies = minhash.link_near_duplicates(docs).filter("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the table ``benchmark``."""
    leaks = decontamination.find_leaks(docs, read_table(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, personal data replaced by its kind and ``n_chars`` counted anew."""
    masked = personal_data.mask_personal_data(docs, personal_data.train_tagger(docs))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """(doc_id, lang, source, n_tokens, ids, text): ``text`` is decoded from the ids."""
    read = byte_bpe.encode(docs, byte_bpe.Vocabulary.read(), keep=["doc_id", "lang", "source"], decoded=True)
    return read.select("doc_id", "lang", "source", F.size("result.ids").cast("long").alias("n_tokens"), "result.ids",
                       F.decode("result.bytes", "UTF-8").alias("text"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents``; the result of the last."""
    docs, place = read_table(spark, folder, "documents"), f"{checkpoint_root(spark)}/corpus-{uuid.uuid4()}"
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{place}/{name}")
        docs = spark.read.parquet(f"{place}/{name}")
    return docs
