"""Who a user is: accounts and devices that belong together, and one row of
everything known about each user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.operators.components import connected_components
from tagloom.plans.cdc import current_rows
from tagloom.plans.labels import latest_user_label
from tagloom.plans.orders import order_score_build
from tagloom.plans.profiles import user_demographics_table
from tagloom.plans.trade import AMOUNT_TYPE
from tagloom.plans.traffic import CLEAN_LINES_SQL
from tagloom.sources.applog import CLEAN, clean_lines, common_field, read_log, with_status
from tagloom.sources.changes import as_long, money, parse_image

# Users come first in the order of nodes, so a group is named after one if it has any.
USER, DEVICE = "1", "2"


def group_identities(raw: DataFrame) -> DataFrame:
    """Every device and user with the group that shared logins put it in."""
    def node(kind: str, name: str):
        return F.when(F.col(name) != "", F.concat(F.lit(kind), F.col(name)))

    pairs = clean_lines(raw, ("mid", "uid")).select(node(DEVICE, "mid").alias("a"), node(USER, "uid").alias("b")).distinct()
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).where("node is not null").distinct()
    named = nodes.join(connected_components(pairs.where("a is not null and b is not null")), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"))
    is_user = F.col("node").startswith(USER)
    sizes = named.groupBy("component").agg(F.count_if(is_user).alias("n_users"), F.count_if(~is_user).alias("n_devices"))

    def kind(name: str):
        return F.when(F.col(name).startswith(USER), "user").otherwise("device")

    return named.join(sizes, "component").select(
        kind("node").alias("node_type"), F.substr("node", F.lit(2)).alias("node_id"),
        F.concat_ws("_", kind("component"), F.substr("component", F.lit(2))).alias("group_id"), "n_users", "n_devices")


def identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts and devices that belong together, over any number of logins."""
    return group_identities(read_log(spark, folder))


def tag_users(demographics: DataFrame, labels: DataFrame, orders: DataFrame, scores: DataFrame, raw: DataFrame) -> DataFrame:
    """One row per user of ``demographics`` with label, spending, favourite
    category and last visit; users without any of these keep their row."""
    image = parse_image(F.col("row_image"), ["user_id", "total_amount", "create_time"])
    spent = orders.select(F.inline(F.array(image))).groupBy(F.col("user_id").alias("uid")).agg(
        F.count("*").alias("order_count"), F.sum(money(F.col("total_amount"))).cast(AMOUNT_TYPE).alias("order_amount"),
        F.max(as_long(F.col("create_time"))).alias("last_order_time"))
    liked = scores.where("b1_name is not null").groupBy(F.col("user_id").alias("uid"), "b1_name").count()
    # The largest count wins, then the first name.
    liked = liked.groupBy("uid").agg(F.min(F.struct(-F.col("count"), "b1_name"))["b1_name"].alias("top_category"))
    seen = with_status(raw).where(F.col("status") == CLEAN).groupBy(common_field("uid").alias("uid")).agg(
        F.max("arrived_at").alias("last_seen"))
    rows = demographics.select("uid", "gender", "age", "decade", "zodiac_sign")
    for more in (labels.select("uid", "age_level"), spent, liked, seen):
        rows = rows.join(more, "uid", "left")
    return rows.select(
        "uid", "gender", "age", "decade", "zodiac_sign", "age_level", F.coalesce("order_count", F.lit(0)).alias("order_count"),
        F.coalesce("order_amount", F.lit(0).cast(AMOUNT_TYPE)).alias("order_amount"), "last_order_time", "top_category", "last_seen")


def user_tag_table(spark: SparkSession, folder: str) -> DataFrame:
    """Everything known about each current user, for choosing audiences."""
    return tag_users(user_demographics_table(spark, folder), latest_user_label(spark, folder),
                     current_rows(spark, folder, "order_info"), order_score_build(spark, folder), read_log(spark, folder))


IDENTITY_GROUPS_SQL = f"""
WITH RECURSIVE l AS (
  SELECT DISTINCT nullif(json_extract_string(payload, '$.common.mid'), '') AS d,
         nullif(json_extract_string(payload, '$.common.uid'), '') AS u
  FROM ({CLEAN_LINES_SQL}) c
), e AS (
  SELECT '2' || d AS a, '1' || u AS b FROM l WHERE d IS NOT NULL AND u IS NOT NULL
  UNION SELECT '1' || u, '2' || d FROM l WHERE d IS NOT NULL AND u IS NOT NULL
), n AS (
  SELECT '2' || d AS a FROM l WHERE d IS NOT NULL UNION SELECT '1' || u FROM l WHERE u IS NOT NULL
), r AS (
  SELECT a, a AS b FROM n UNION SELECT r.a, e.b FROM r JOIN e ON r.b = e.a
)
SELECT CASE a[1] WHEN '1' THEN 'user' ELSE 'device' END, a[2:],
       CASE min(b)[1] WHEN '1' THEN 'user_' ELSE 'device_' END || min(b)[2:],
       count(*) FILTER (b[1] = '1'), count(*) FILTER (b[1] = '2')
FROM r GROUP BY a
"""
