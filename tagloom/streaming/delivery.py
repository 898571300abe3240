"""Jobs run over a folder's present input, with their outputs left as tables.

Each function starts the streaming job in a fresh work folder below
``spark.checkpoint.dir``, waits until it has read everything, and returns the
rows of the table or JSON records that it left.  To keep a job running on
folders of your own, call its ``run_`` function with an interval.
"""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tagloom.plans import labels, orders
from tagloom.plans.dimensions import read_category_hierarchy
from tagloom.session import checkpoint_root
from tagloom.sources.sinks import save_catalog_table, write_json_records
from tagloom.streaming import incremental, jobs
from tagloom.streaming import user_labels as label_stream


def _work_folder(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_root(spark)}/{name}-{uuid4().hex}"


def _finish(run: Callable, spark: SparkSession, folder: str) -> str:
    """The output folder of a job that has read its present input."""
    work = _work_folder(spark, run.__name__)
    run(spark, folder, f"{work}/out", f"{work}/checkpoint").awaitTermination()
    return f"{work}/out"


def change_feed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted changes landed by source table and capture date."""
    return jobs.read_landed_changes(spark, _finish(jobs.run_change_feed_ingest, spark, folder))


def cdc_audit_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every change once, appended to the audit table."""
    return jobs.read_audit_log(spark, _finish(jobs.run_cdc_audit_log, spark, folder))


def cdc_table_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Current rows of the merged tables."""
    return jobs.read_current_state(spark, _finish(jobs.run_cdc_table_merge, spark, folder))


def user_history(spark: SparkSession, folder: str) -> DataFrame:
    """Versions of each user in the history table."""
    return jobs.read_user_history(spark, _finish(jobs.run_user_history, spark, folder))


def dimension_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Cells of the keyed dimension tables that routing rules feed."""
    return jobs.read_dimension_cells(spark, _finish(jobs.run_dimension_sync, spark, folder))


def dimension_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the keyed sku dimension table."""
    return jobs.read_sku_dimension(spark, _finish(jobs.run_dimension_upsert, spark, folder))


def fact_route_write(spark: SparkSession, folder: str) -> DataFrame:
    """Fields of the JSON objects written below each fact target."""
    return jobs.read_fact_cells(spark, _finish(jobs.run_fact_route_write, spark, folder))


def order_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Every order with the time of each step, kept by order day."""
    return jobs.read_order_lifecycle(spark, _finish(jobs.run_order_lifecycle, spark, folder))


def log_split(spark: SparkSession, folder: str) -> DataFrame:
    """Typed records of every non-null log line, stored by output and day."""
    return jobs.read_log_split(spark, _finish(jobs.run_log_split, spark, folder)).drop("record")


def category_dim_table(spark: SparkSession, folder: str) -> DataFrame:
    """The three-level category dimension, saved as the table ``category_dim``."""
    return spark.table(save_catalog_table(read_category_hierarchy(spark, folder), "category_dim"))


def user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """User profiles, written as JSON records."""
    out = _finish(incremental.run_user_profile_build, spark, folder)
    return write_json_records(incremental.read_profiles(spark, out), f"{out}/json")


def page_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Page scores, written as JSON records."""
    out = _finish(incremental.run_page_score_build, spark, folder)
    return write_json_records(incremental.read_page_scores(spark, folder, out), f"{out}/json")


def order_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Order scores, written as JSON records."""
    out = _finish(incremental.run_order_pairs, spark, folder)
    return write_json_records(incremental.read_order_scores(spark, folder, out), f"{out}/json")


def band_joined_order_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Order scores with catalog rows changed near the order, written as JSON records."""
    return write_json_records(orders.order_score_band_joined(spark, folder),
                              _work_folder(spark, "order_scores"))


def combined_outputs(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Profiles, page scores and spu-based order scores of one job, which reads
    each stream once; each is written as JSON records."""
    work = _work_folder(spark, "combined")
    out = f"{work}/out"
    for query in incremental.run_combined_label_build(spark, folder, out, f"{work}/checkpoint"):
        query.awaitTermination()
    results = {
        "profiles": incremental.read_profiles(spark, f"{out}/profile"),
        "page_scores": incremental.read_page_scores(spark, folder, f"{out}/page"),
        "order_scores": incremental.read_combined_order_scores(spark, folder, f"{out}/order"),
    }
    return {name: write_json_records(rows, f"{work}/{name}") for name, rows in results.items()}


def combined_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Order scores of the combined job; its profiles and page scores stay beside them."""
    return combined_outputs(spark, folder)["order_scores"]


def user_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Fused labels that hold after all JSON records that the label stream sent."""
    return label_stream.sent_labels(spark, _finish(label_stream.run_user_labels, spark, folder))


def latest_user_label(spark: SparkSession, folder: str) -> DataFrame:
    """The label table keyed by user, which the label stream also keeps."""
    table = _work_folder(spark, "latest_labels")
    label_stream.upsert_latest_labels(labels.latest_user_label(spark, folder), table, 0)
    return label_stream.read_label_table(spark, table)
