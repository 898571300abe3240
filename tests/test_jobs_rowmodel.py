"""Jobs against the row-by-row models in ``rowmodel`` on the small tables and
on the odd copy (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from tagloom.plans import audience, dimensions
from tests import rowmodel
from tests.conftest import bag

FOLDERS = ["small", "odd"]


@pytest.fixture(params=FOLDERS)
def folder(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def check(got_df, want_rows):
    got = got_df.collect()
    assert bag(got) == bag(want_rows)


def test_dimension_upsert(spark, folder):
    check(dimensions.dimension_upsert(spark, folder), rowmodel.dimension_upsert(folder))


def test_dimension_sync(spark, folder):
    check(dimensions.dimension_sync(spark, folder), rowmodel.dimension_sync(folder))


def test_fact_route_write(spark, folder):
    check(dimensions.fact_route_write(spark, folder), rowmodel.fact_route_write(folder))


def test_sku_orders(spark, folder):
    from tagloom.plans import trade
    check(trade.sku_orders(spark, folder), rowmodel.sku_orders(folder))


def test_comment_order_join(spark, folder):
    from tagloom.plans import comments
    check(comments.comment_order_join(spark, folder), rowmodel.comment_order_join(folder))


def test_lexicon_flags(spark, folder):
    from tagloom.plans import comments
    check(comments.lexicon_flags(spark, folder), rowmodel.lexicon_flags(folder))


def test_dimension_enrich(spark, folder):
    check(dimensions.dimension_enrich(spark, folder), rowmodel.dimension_enrich(folder))


def test_dimension_read(spark, folder):
    want_ids = set()
    for _e, i in rowmodel.table_changes(folder, "order_detail", key=None):
        try:
            want_ids.add(int(i.get("sku_id")))
        except (TypeError, ValueError):
            pass
    want = [r for r in rowmodel.dimension_upsert(folder) if r[0] in want_ids]
    check(dimensions.dimension_read(spark, folder), want)


def test_user_tag_table(spark, folder):
    got = audience.user_tag_table(spark, folder).collect()
    seen = {r.uid: r.last_seen for r in got}
    want = [(*w[:-1], w[-1] and w[-1].replace(tzinfo=None)) for w in rowmodel.user_tags(folder)]
    assert sum(x is not None for x in seen.values()) > 0
    assert bag(got) == bag(want)
