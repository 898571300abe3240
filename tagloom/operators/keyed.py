"""Per-key reductions over ordered change rows.

These replace per-key state machines with aggregations: an ordering struct
is compared with ``max``/``min``, which Spark computes with a partial
aggregate before the shuffle, so a key holding a large share of the rows is
pre-reduced on every map task instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ORD = "__ord"


def _struct(cols: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    latest: bool = True,
) -> DataFrame:
    """One row per key: the row with the largest (or smallest) order tuple."""
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    payload = F.struct(*[F.col(c) for c in rest])
    pick = F.max_by if latest else F.min_by
    return df.groupBy(*keys).agg(
        pick(payload, _struct(order_cols)).alias("__row")
    ).select(*keys, *[F.col("__row")[c].alias(c) for c in rest])


def fold_upserts(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    fields: Sequence[str],
    op_col: str = "op",
    delete_op: str = "d",
    extra_last: Sequence[str] = (),
) -> DataFrame:
    """Fold a keyed change log into its final state.

    Changes apply in ``order_cols`` order.  A delete removes the key; any
    other change sets each field whose value is neither null nor empty text
    and leaves the others as they were.  Keys whose last change is a delete
    are absent.  ``extra_last`` columns are taken from the last applied
    (non-delete) change.

    One aggregation: per field, the latest non-empty value with its order
    tuple; per key, the latest delete.  A field survives when its latest value
    came after the latest delete.
    """
    keys = list(keys)
    ord_ = _struct(order_cols)
    is_delete = F.col(op_col) == delete_op
    aggs = [
        F.max(F.when(is_delete, ord_)).alias("__last_delete"),
        F.max(F.when(~is_delete, F.struct(
            ord_.alias("o"), *[F.col(c) for c in extra_last]
        ))).alias("__last_put"),
    ]
    for f in fields:
        val = F.col(f)
        ok = ~is_delete & val.isNotNull() & (val.cast("string") != "")
        aggs.append(
            F.max(F.when(ok, F.struct(ord_.alias("o"), val.alias("v")))).alias(
                f"__f_{f}"
            )
        )
    folded = df.groupBy(*keys).agg(*aggs)
    last_delete = F.col("__last_delete")
    alive = F.col("__last_put").isNotNull() & (
        last_delete.isNull() | (F.col("__last_put")["o"] > last_delete)
    )
    out = [F.col(k) for k in keys]
    for f in fields:
        cell = F.col(f"__f_{f}")
        keep = last_delete.isNull() | (cell["o"] > last_delete)
        out.append(F.when(keep, cell["v"]).alias(f))
    out += [F.col("__last_put")[c].alias(c) for c in extra_last]
    return folded.where(alive).select(*out)


def new_maxima(
    df: DataFrame,
    key: str,
    arrival_cols: Sequence[str],
    value_col: str,
    bucket_col: str | None = None,
) -> DataFrame:
    """Rows whose value is strictly above every earlier-arriving value of the key.

    Without ``bucket_col`` the running maximum is a window over the key, so a
    key's rows meet in one task.  With ``bucket_col`` (a coarse, arrival-
    ordered bucket such as a range of sequence numbers) the window runs per
    (key, bucket), and the maximum of all earlier buckets comes from a
    per-bucket summary -- a hot key is then spread over its buckets.
    """
    order = [F.col(c) for c in arrival_cols]
    if bucket_col is None:
        w = Window.partitionBy(key).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        prev = F.max(F.col(value_col)).over(w)
        return (
            df.withColumn("__prev_max", prev)
            .where(F.col("__prev_max").isNull() | (F.col(value_col) > F.col("__prev_max")))
            .drop("__prev_max")
        )
    within = Window.partitionBy(key, bucket_col).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    rows = df.withColumn("__prev_in", F.max(F.col(value_col)).over(within))
    summary = df.groupBy(key, bucket_col).agg(F.max(value_col).alias("__bmax"))
    before = Window.partitionBy(key).orderBy(bucket_col).rowsBetween(
        Window.unboundedPreceding, -1)
    summary = summary.select(key, bucket_col, F.max("__bmax").over(before).alias("__prev_b"))
    joined = rows.join(summary, [key, bucket_col], "left")
    prev = F.greatest(F.col("__prev_in"), F.col("__prev_b"))
    return joined.where(prev.isNull() | (F.col(value_col) > prev)).drop("__prev_in", "__prev_b")


def next_in_key(
    df: DataFrame,
    key: str,
    order_cols: Sequence[str],
    value_col: str,
    alias: str,
    bucket_col: str | None = None,
) -> DataFrame:
    """Add ``alias`` = ``value_col`` of the next row of the same key.

    With ``bucket_col`` (coarse and monotone in the order, e.g. the day of a
    time) the next row is looked up inside (key, bucket); the last row of a
    bucket takes the first row of the key's next non-empty bucket, found on a
    per-bucket summary.  A hot key is then spread over its buckets.
    """
    order = [F.col(c) for c in order_cols]
    if bucket_col is None:
        w = Window.partitionBy(key).orderBy(*order)
        return df.withColumn(alias, F.lead(F.col(value_col)).over(w))
    w = Window.partitionBy(key, bucket_col).orderBy(*order)
    rows = df.withColumn("__next_in", F.lead(F.col(value_col)).over(w))
    first = df.groupBy(key, bucket_col).agg(
        F.min_by(F.col(value_col), F.struct(*order)).alias("__first"))
    nxt = Window.partitionBy(key).orderBy(bucket_col)
    first = first.select(key, bucket_col, F.lead("__first").over(nxt).alias("__next_b"))
    joined = rows.join(first, [key, bucket_col], "left")
    return joined.withColumn(alias, F.coalesce(F.col("__next_in"), F.col("__next_b"))).drop(
        "__next_in", "__next_b")
