"""What visitors did: who browsed before logging in, the path of each session,
how far each sku got from exposure to order, and who came back after
registering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagloom.functions.calendar import MS_PER_HOUR, date_text, floor_div, local_date
from tagloom.plans.traffic import CLEAN_LINES_SQL
from tagloom.session import cut_lineage
from tagloom.sources.applog import CLEAN, clean_lines, common_field, present, read_log, vget, with_status
from tagloom.sources.changes import read_changes, table_rows


def _filled(name: str):
    return F.col(name).isNotNull() & (F.col(name) != "")


# ---------------------------------------------------------------- anonymous lines

def attribute_lines(raw: DataFrame, bucket_ms: int = MS_PER_HOUR) -> DataFrame:
    """Anonymous lines with the user last known on the device before them, else
    the first one known after them.

    Lines are put in order within a device and hour only.  What was known
    before that hour, and first of all, comes from one row per device and hour,
    so a device with very many lines is spread over many tasks.
    """
    lines = clean_lines(raw, ("mid", "uid")).where(_filled("mid")).select(
        "log_offset", "mid", "ts", F.when(_filled("uid"), F.col("uid")).alias("uid"),
        floor_div(F.col("ts"), bucket_ms).alias("hour"))
    known = F.when(F.col("uid").isNotNull(), F.struct("ts", "log_offset", "uid"))
    # Written first: a small table, whose join doesn't carry the parsing of the lines along.
    hours = cut_lineage(lines.groupBy("mid", "hour").agg(F.min(known)["uid"].alias("first"), F.max(known)["uid"].alias("last")))
    device = Window.partitionBy("mid").orderBy("hour")
    hours = hours.select(
        "mid", "hour",
        F.last("last", ignorenulls=True).over(device.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"),
        F.first("first", ignorenulls=True).over(
            device.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("first"))
    so_far = Window.partitionBy("mid", "hour").orderBy("ts", "log_offset").rowsBetween(Window.unboundedPreceding, 0)
    placed = lines.withColumn("within", F.last("uid", ignorenulls=True).over(so_far)).where("uid is null").drop("uid")
    before = F.coalesce("within", "earlier")
    return placed.join(hours, ["mid", "hour"]).select(
        "log_offset", "mid", "ts", F.coalesce(before, "first").alias("uid"),
        F.when(before.isNotNull(), "before").when(F.col("first").isNotNull(), "after").otherwise("none").alias("source"))


def anonymous_traffic_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """The likely user of every log line sent without a login."""
    return attribute_lines(read_log(spark, folder))


# ---------------------------------------------------------------- sessions

def session_paths(raw: DataFrame) -> DataFrame:
    """One row per (device, session) with its pages in order."""
    fields = ("mid", "sid", "uid")
    lines = with_status(raw).where((F.col("status") == CLEAN) & ~present("$.start")).select(
        "log_offset", "ts", F.sha2("payload", 256).alias("digest"), *(common_field(f).alias(f) for f in fields),
        vget("$.page.page_id", "string").alias("page_id"), vget("$.page.during_time", "bigint").alias("stay"))
    # Equal payloads agree in every column but the offset.
    once = lines.where(_filled("mid") & _filled("sid")).groupBy(*fields, "ts", "page_id", "stay", "digest").agg(
        F.min("log_offset").alias("log_offset"))
    sessions = once.groupBy("mid", "sid").agg(
        F.sort_array(F.collect_list(F.struct("ts", "log_offset", "page_id", "uid"))).alias("lines"),
        F.coalesce(F.sum("stay"), F.lit(0)).cast("bigint").alias("dwell_ms"))
    first, last = F.element_at("lines", 1), F.element_at("lines", -1)
    return sessions.select(
        "mid", "sid", F.when(last["uid"] != "", last["uid"]).alias("uid"), first["ts"].alias("start_ts"),
        last["ts"].alias("end_ts"), F.size("lines").cast("bigint").alias("page_count"),
        F.col("lines.page_id").alias("path"), first["page_id"].alias("entry_page"), last["page_id"].alias("exit_page"), "dwell_ms")


def session_journeys(spark: SparkSession, folder: str) -> DataFrame:
    """The path of pages that each visitor took in a session."""
    return session_paths(read_log(spark, folder))


# ---------------------------------------------------------------- funnel

STEPS = ("exposures", "detail_views", "cart_adds", "order_lines")


def sku_events(raw: DataFrame) -> DataFrame:
    """(cur_date, sku_id, step) of every exposure, detail view and cart add."""
    def items(part: str, step: str, chosen: str):
        return f"""transform(filter(coalesce(try_variant_get(v, '$.{part}', 'array<variant>'), array()),
            x -> {chosen} AND try_variant_get(x, '$.item_type', 'string') = 'sku_id'),
            x -> struct('{step}' AS step, try_variant_get(x, '$.item', 'string') AS item))"""

    detail = """CASE WHEN try_variant_get(v, '$.page.page_id', 'string') = 'good_detail'
        AND try_variant_get(v, '$.page.item_type', 'string') = 'sku_id'
        THEN array(struct('detail_views' AS step, try_variant_get(v, '$.page.item', 'string') AS item))
        ELSE array() END"""
    found = F.expr(f"""concat({items('displays', 'exposures', 'true')}, {detail},
        {items('actions', 'cart_adds', "try_variant_get(x, '$.action_id', 'string') = 'cart_add'")})""")
    lines = with_status(raw).where((F.col("status") == CLEAN) & ~present("$.start")).select(
        date_text("ts").alias("cur_date"), F.sha2("payload", 256).alias("digest"), found.alias("events"))
    once = lines.where(F.size("events") > 0).distinct()
    return once.select("cur_date", F.inline("events")).select(
        "cur_date", F.col("item").try_cast("bigint").alias("sku_id"), "step").where("sku_id is not null")


def ordered_skus(envelopes: DataFrame) -> DataFrame:
    """(cur_date, sku_id, step) of every new order line."""
    lines = table_rows(envelopes, "order_detail", ops=("c",)).select(
        date_text("ts_ms").alias("cur_date"), F.col("img.sku_id").try_cast("bigint").alias("sku_id"), F.col("img.id").alias("id"))
    return lines.where("sku_id is not null").distinct().select("cur_date", "sku_id", F.lit("order_lines").alias("step"))


def sku_conversion_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Exposures, detail views, cart adds and order lines per day and sku."""
    events = sku_events(read_log(spark, folder)).union(ordered_skus(read_changes(spark, folder, ["order_detail"])))
    return events.groupBy("cur_date", "sku_id").agg(*(F.count_if(F.col("step") == s).alias(s) for s in STEPS))


# ---------------------------------------------------------------- retention

def retention(raw: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Users of each registration day, and those of them active so many days later."""
    new = table_rows(envelopes, "user_info", ops=("c",)).groupBy(F.col("img.id").alias("uid")).agg(
        local_date(F.min("ts_ms")).alias("cohort"))
    active = clean_lines(raw, ("uid",)).where(_filled("uid")).select("uid", local_date("ts").alias("day")).distinct()
    came = active.join(new, "uid").select("cohort", F.datediff("day", "cohort").alias("day_number")).where("day_number >= 0")
    # Every user counts once towards the cohort, under a number that no day has.
    counted = came.union(new.select("cohort", F.lit(-1))).groupBy("cohort", "day_number").count()
    size = F.col("day_number") == -1
    sizes = counted.where(size).select("cohort", F.col("count").alias("cohort_users"))
    days = counted.where(~size).union(sizes.select("cohort", F.lit(0), F.lit(0).cast("bigint"))).groupBy(
        "cohort", "day_number").agg(F.sum("count").alias("active_users"))
    return days.join(sizes, "cohort").select(
        F.date_format("cohort", "yyyy-MM-dd").alias("cohort_date"), "day_number", "cohort_users", "active_users")


def registration_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many of the users who registered on a day come back on later days."""
    return retention(read_log(spark, folder), read_changes(spark, folder, ["user_info"]))


# ---------------------------------------------------------------- DuckDB statements

_IMAGE = """
SELECT DISTINCT change_seq, ts_ms, after FROM db_changes
WHERE source."table" = '{table}' AND op = 'c' AND (CASE WHEN json_valid(after) THEN json_type(after) END) = 'OBJECT'
  AND json_extract_string(after, '$.id') <> ''
"""
_DATE = "CAST(epoch_ms({} + 28800000) AS DATE)"

ATTRIBUTED_LINES_SQL = f"""
WITH l AS (
  SELECT log_offset, json_extract_string(payload, '$.common.mid') AS mid,
         CAST(json_extract_string(payload, '$.ts') AS BIGINT) AS ts,
         nullif(json_extract_string(payload, '$.common.uid'), '') AS uid
  FROM ({CLEAN_LINES_SQL}) c WHERE json_extract_string(payload, '$.common.mid') <> ''
), p AS (
  SELECT *, last_value(uid IGNORE NULLS) OVER (PARTITION BY mid ORDER BY ts, log_offset
                                               ROWS UNBOUNDED PRECEDING) AS earlier,
         first_value(uid IGNORE NULLS) OVER (PARTITION BY mid ORDER BY ts, log_offset
                                             ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS later
  FROM l
)
SELECT log_offset, mid, ts, coalesce(earlier, later),
       CASE WHEN earlier IS NOT NULL THEN 'before' WHEN later IS NOT NULL THEN 'after' ELSE 'none' END
FROM p WHERE uid IS NULL
"""

_PAGE_LINES = f"""
SELECT payload, min(log_offset) AS log_offset FROM ({CLEAN_LINES_SQL}) c
WHERE coalesce(json_type(payload, '$.start'), 'NULL') = 'NULL' GROUP BY payload
"""

SESSION_PATHS_SQL = f"""
WITH l AS (
  SELECT log_offset, CAST(json_extract_string(payload, '$.ts') AS BIGINT) AS ts,
         json_extract_string(payload, '$.common.mid') AS mid, json_extract_string(payload, '$.common.sid') AS sid,
         json_extract_string(payload, '$.common.uid') AS uid, json_extract_string(payload, '$.page.page_id') AS page_id,
         CAST(json_extract_string(payload, '$.page.during_time') AS BIGINT) AS stay
  FROM ({_PAGE_LINES}) p
), s AS (
  SELECT mid, sid, list(uid ORDER BY ts, log_offset)[-1] AS uid, min(ts) AS start_ts, max(ts) AS end_ts,
         count(*) AS n, list(page_id ORDER BY ts, log_offset) AS path, coalesce(sum(stay), 0) AS dwell_ms
  FROM l WHERE mid <> '' AND sid <> '' GROUP BY mid, sid
)
SELECT mid, sid, nullif(uid, ''), start_ts, end_ts, n, path, path[1], path[-1], CAST(dwell_ms AS BIGINT) FROM s
"""

SKU_FUNNEL_SQL = f"""
WITH l AS (
  SELECT payload, {_DATE.format("CAST(json_extract_string(payload, '$.ts') AS BIGINT)")} AS d FROM ({_PAGE_LINES}) p
), e AS (
  SELECT d, 'display' AS step, unnest(CAST(json_extract(payload, '$.displays') AS JSON[])) AS x FROM l
  UNION ALL
  SELECT d, 'action', unnest(CAST(json_extract(payload, '$.actions') AS JSON[])) FROM l
  UNION ALL
  SELECT d, 'page', json_extract(payload, '$.page') FROM l WHERE json_extract_string(payload, '$.page.page_id') = 'good_detail'
), s AS (
  SELECT d, step, TRY_CAST(json_extract_string(x, '$.item') AS BIGINT) AS sku_id FROM e
  WHERE json_extract_string(x, '$.item_type') = 'sku_id'
    AND (step <> 'action' OR json_extract_string(x, '$.action_id') = 'cart_add')
  UNION ALL
  SELECT DISTINCT ON (d, sku_id, id) d, 'order', sku_id FROM (
    SELECT {_DATE.format("ts_ms")} AS d, TRY_CAST(json_extract_string(after, '$.sku_id') AS BIGINT) AS sku_id,
           json_extract_string(after, '$.id') AS id
    FROM ({_IMAGE.format(table="order_detail")}) i)
)
SELECT strftime(d, '%Y-%m-%d'), sku_id, count(*) FILTER (step = 'display'), count(*) FILTER (step = 'page'),
       count(*) FILTER (step = 'action'), count(*) FILTER (step = 'order')
FROM s WHERE sku_id IS NOT NULL GROUP BY d, sku_id
"""

RETENTION_SQL = f"""
WITH u AS (
  SELECT json_extract_string(after, '$.id') AS uid, {_DATE.format("min(ts_ms)")} AS c
  FROM ({_IMAGE.format(table="user_info")}) i GROUP BY 1
), a AS (
  SELECT DISTINCT json_extract_string(payload, '$.common.uid') AS uid,
         {_DATE.format("CAST(json_extract_string(payload, '$.ts') AS BIGINT)")} AS d FROM ({CLEAN_LINES_SQL}) l
), n AS (
  SELECT c, d - c AS k, uid FROM u JOIN a USING (uid) WHERE d >= c UNION ALL SELECT DISTINCT c, 0, NULL FROM u
)
SELECT strftime(n.c, '%Y-%m-%d'), CAST(k AS INT), (SELECT count(*) FROM u WHERE u.c = n.c), count(uid)
FROM n GROUP BY n.c, k
"""
