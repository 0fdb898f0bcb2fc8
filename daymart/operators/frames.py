"""Window frames that stay parallel over large partitions.

* ``day_range_sums``: RANGE frames over a date column. Values are first summed per (key, day),
  so a key contributes at most one row per calendar day to the window; the frame is evaluated
  over those daily totals and joined back to every row on (key, day).
* ``row_frame_sums``: ROWS frames by position. Partitions within a task's row budget use one
  plain window holding every frame (one shuffle). Hot partitions (at most one per shuffle
  partition) take positions and prefix sums from range-split ranking; a frame [i + a, i + b]
  is then prefix(i + b) - prefix(i + a - 1), where the two prefixes are looked up with
  equi-joins on (key, position) - spread over all tasks even for one huge key.
* ``near_value_totals``: RANGE frames over a number, in slices that overlap by the frame's width.

Sums skip nulls and are null when the frame holds no non-null value, as SQL's SUM does.
"""

from __future__ import annotations

import decimal
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daymart.operators.joins import hot_keys
from daymart.operators.ranking import Outputs, range_split_ranked

UNBOUNDED = None


def _null_if_empty(total: Column, count: Column) -> Column:
    return F.when(count > 0, total)


def day_range_sums(
    df: DataFrame,
    key: str,
    day: str,
    value: str,
    frames: Mapping[str, tuple[int | None, int | None]],
) -> DataFrame:
    """Add one column per frame: sum of ``value`` over rows of the same ``key`` whose ``day``
    lies between ``day + start`` and ``day + end`` days (``None``: unbounded), ties included."""
    daily = df.groupBy(key, day).agg(
        F.sum(value).alias("_ds"), F.count(value).alias("_dc")
    ).withColumn("_dn", F.unix_date(F.col(day)))
    by_day = Window.partitionBy(key).orderBy("_dn")
    cols = []
    for name, (start, end) in frames.items():
        w = by_day.rangeBetween(
            Window.unboundedPreceding if start is None else start,
            Window.unboundedFollowing if end is None else end,
        )
        cols.append(_null_if_empty(F.sum("_ds").over(w), F.sum("_dc").over(w)).alias(name))
    framed = daily.select(key, day, *cols)
    return df.join(framed, [key, day], "left").select(*df.columns, *frames.keys())


def row_frame_sums(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    value: str,
    frames: Mapping[str, tuple[int | None, int | None]],
    rows_per_task: int | None = None,
) -> DataFrame:
    """Add one column per frame: sum of ``value`` over rows ``start``..``end`` positions from
    this one (``None``: unbounded) in ``order_by`` order within ``partition_by``.

    Partitions over ``rows_per_task`` rows (default: the average rows per shuffle partition)
    are hot and use prefix sums; the others use a plain window."""
    if not partition_by:
        return _frames_by_prefix(df, partition_by, order_by, value, frames)
    hot = hot_keys(df, partition_by, rows_per_task)
    if hot.isEmpty():
        return _frames_by_window(df, partition_by, order_by, value, frames)
    keys = F.broadcast(hot.select(*partition_by))
    on = [df[k].eqNullSafe(keys[k]) for k in partition_by]
    cold_rows = df.join(keys, on, "left_anti")
    hot_rows = df.join(keys, on, "left_semi")
    cold = _frames_by_window(cold_rows, partition_by, order_by, value, frames)
    split = _frames_by_prefix(hot_rows, partition_by, order_by, value, frames)
    return cold.unionByName(split)


def _frames_by_window(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    value: str,
    frames: Mapping[str, tuple[int | None, int | None]],
) -> DataFrame:
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    sums = []
    for name, (start, end) in frames.items():
        frame = w.rowsBetween(
            Window.unboundedPreceding if start is None else start,
            Window.unboundedFollowing if end is None else end,
        )
        sums.append(F.sum(value).over(frame).cast("long").alias(name))
    return df.select(*[F.col(c) for c in df.columns], *sums)


def _frames_by_prefix(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    value: str,
    frames: Mapping[str, tuple[int | None, int | None]],
) -> DataFrame:
    base = range_split_ranked(
        df,
        partition_by,
        order_by,
        Outputs(row_number="_pos", group_rows="_n", prefix_of=value),
        None,
    ).withColumn("_grp", F.struct(*[F.col(k) for k in partition_by]))
    v = F.coalesce(F.col(value), F.lit(0))
    vc = F.col(value).isNotNull().cast("long")
    prefix = base.select(
        F.col("_grp").alias("_pg"),
        F.col("_pos").alias("_pp"),
        F.col("prefix_sum").alias("_pps"),
        F.col("prefix_count").alias("_ppc"),
    )
    out = base
    sums: list[Column] = []
    for i, (name, (start, end)) in enumerate(frames.items()):
        # Upper end: prefix at pos + end, clamped to [0, n] (prefix 0 is 0).
        if end is None:
            hi_s, hi_c = F.col("group_sum"), F.col("group_count")
        elif end == 0:
            hi_s, hi_c = F.col("prefix_sum"), F.col("prefix_count")
        else:
            hi = F.least(F.greatest(F.col("_pos") + end, F.lit(0)), F.col("_n"))
            out = out.join(
                prefix.withColumnsRenamed({"_pps": f"_hs{i}", "_ppc": f"_hc{i}"}),
                (F.col("_grp") == F.col("_pg")) & (F.col("_pp") == hi),
                "left",
            ).drop("_pg", "_pp")
            hi_s = F.coalesce(F.col(f"_hs{i}"), F.lit(0))
            hi_c = F.coalesce(F.col(f"_hc{i}"), F.lit(0))
        # Lower end: prefix at pos + start - 1, clamped likewise; an empty frame gives null.
        if start is None:
            lo_s, lo_c = F.lit(0), F.lit(0)
        elif start == 0:
            lo_s, lo_c = F.col("prefix_sum") - v, F.col("prefix_count") - vc
        else:
            lo = F.least(F.greatest(F.col("_pos") + start - 1, F.lit(0)), F.col("_n"))
            out = out.join(
                prefix.withColumnsRenamed({"_pps": f"_ls{i}", "_ppc": f"_lc{i}"}),
                (F.col("_grp") == F.col("_pg")) & (F.col("_pp") == lo),
                "left",
            ).drop("_pg", "_pp")
            lo_s = F.coalesce(F.col(f"_ls{i}"), F.lit(0))
            lo_c = F.coalesce(F.col(f"_lc{i}"), F.lit(0))
        sums.append(_null_if_empty(hi_s - lo_s, hi_c - lo_c).cast("long").alias(name))
    return out.select(*df.columns, *sums)


def near_value_totals(
    rows: DataFrame, keys: Sequence[str], value: str, below, above, sums: Sequence[str] = ()
) -> DataFrame:
    """Totals over all rows of a key whose ``value`` lies within a range around each value.

    Like a RANGE frame from ``value - below`` to ``value + above``, both included, but for keys of any
    size, even for a single one. Returns one row per key and distinct value (a decimal or whole number):
    ``near_rows``, and for each column x of ``sums`` its ``near_x`` (sum) and ``near_x_rows`` (non-null
    ones). Rows without a value form a range of their own.

    Rows with equal values are added up first. The values are then cut into slices, and those near a
    border are copied to the next slice, so that every slice is a window of its own.
    """
    kind = rows.schema[value].dataType
    unit = decimal.Decimal(10) ** getattr(kind, "scale", 0)
    below, above = (int(decimal.Decimal(str(x)) * unit) for x in (below, above))
    span = max(1, below + above)
    totals = [F.count(F.lit(1)).alias("near_rows")]
    for name in sums:
        totals += [F.sum(name).alias(f"near_{name}"), F.count(name).alias(f"near_{name}_rows")]
    at = (F.col(value) * F.lit(unit)).cast("long")
    # A slice is named by the smallest value in it.
    place = lambda shift: F.col("_at") + shift - F.pmod(F.col("_at") + shift, F.lit(span))
    sliced = (
        rows.groupBy(*keys, value).agg(*totals).withColumn("_at", at).withColumn("_own", place(0))
        .withColumn("_slice", F.explode_outer(F.sequence(place(-above), place(below), F.lit(span))))
    )
    frame = Window.partitionBy(*keys, "_slice").orderBy("_at").rangeBetween(-below, above)
    names = [name for name in sliced.columns if name.startswith("near_")]
    around = sliced.select(*keys, value, "_own", "_slice", *(F.sum(x).over(frame).alias(x) for x in names))
    return around.where(F.col("_own").eqNullSafe(F.col("_slice"))).select(*keys, value, *names)
