"""Known answers on small rows built here, including odd rows (nulls, ties,
boundaries, repeats)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from tagloom.functions.calendar import date_text, local_hour, window_start_ms, window_texts
from tagloom.operators.keyed import fold_upserts, new_maxima
from tagloom.operators.bloom import bloom_dedupe, bloom_parameters

D = Decimal


def test_calendar_at_utc8(spark):
    ms = 1772377200000  # 2026-03-01 23:00 at UTC+8
    df = spark.createDataFrame([(ms,), (ms + 3_600_000,)], "ms bigint")
    got = df.select(date_text("ms"), local_hour("ms"),
                    *window_texts(window_start_ms(F.col("ms")))).collect()
    assert tuple(got[0]) == ("2026-03-01", 23, "2026-03-01 00:00:00", "2026-03-02 00:00:00",
                             "2026-03-01")
    assert tuple(got[1]) == ("2026-03-02", 0, "2026-03-02 00:00:00", "2026-03-03 00:00:00",
                             "2026-03-02")


def test_version_filters(spark):
    df = spark.createDataFrame([("u", 1, 5), ("u", 2, 5), ("u", 3, 3), ("u", 4, 7), ("v", 5, None)],
                               "k string, seq int, v int")
    got = sorted(r["seq"] for r in new_maxima(df.where("v is not null"), "k", ["seq"], "v").collect())
    assert got == [1, 4]


def test_fold_keeps_old_cells(spark):
    rows = [("k", 1, "c", "1", "2"), ("k", 2, "u", "", "3"), ("j", 1, "c", "x", None),
            ("j", 2, "d", None, None), ("i", 1, "c", "p", None), ("i", 2, "d", None, None),
            ("i", 3, "u", None, "q")]
    df = spark.createDataFrame(rows, "key string, o int, op string, a string, b string")
    got = sorted(tuple(r) for r in fold_upserts(df, ["key"], ["o"], ["a", "b"]).collect())
    assert got == [("i", None, "q"), ("k", "1", "3")]


def test_bloom_filter_parameters_and_guarantees(spark):
    assert bloom_parameters(100_000, 0.01) == (958506, 7)
    keys = spark.createDataFrame([("u", f"u_{i}", i) for i in range(2000)] + [("w", "w_1", 1)],
                                 "g string, key string, o int")
    passed = keys.join(bloom_dedupe(keys, "g", "key", "o", expected=2000, fp_rate=0.01),
                       ["g", "o"], "left_semi")
    got = passed.collect()
    assert len({(r.g, r.key) for r in got}) == len(got)
    assert sum(1 for r in got if r.g == "u") >= 2000 * (1 - 2 * 0.01)
    assert ("w", "w_1") in {(r.g, r.key) for r in got}


def test_bucketed_running_steps_equal_plain(spark):
    """The bucketed forms (a busy key split over buckets) give the plain results."""
    import random

    from tagloom.operators.keyed import next_in_key

    rng = random.Random(3)
    rows = [("hot" if i % 3 else f"k{i % 7}", i, rng.randint(0, 50)) for i in range(400)]
    df = spark.createDataFrame(rows, "k string, seq int, v int").withColumn(
        "b", F.floor(F.col("seq") / 37))
    plain = {r.seq for r in new_maxima(df, "k", ["seq"], "v").collect()}
    split = {r.seq for r in new_maxima(df, "k", ["seq"], "v", bucket_col="b").collect()}
    assert plain == split
    a = {(r.seq, r.nxt) for r in next_in_key(df, "k", ["seq"], "seq", "nxt").collect()}
    b = {(r.seq, r.nxt) for r in next_in_key(df, "k", ["seq"], "seq", "nxt", "b").collect()}
    assert a == b
