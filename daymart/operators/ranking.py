"""Window rankings that stay parallel when a window partition is huge.

A Spark window puts every row of one window partition into one task. Rankings over a whole day,
a whole table or one very large merchant would then run in a single task. ``ranked`` splits
the groups by size first:

* Groups within one task's row budget (the rows per shuffle partition) - nearly always almost
  all of them - use an ordinary window: one shuffle on the partition keys, nothing joined back.
* Hot groups (over the budget; at most one per shuffle partition, so their list is small and
  is broadcast) are ranked by range splitting:

  1. their rows are range-partitioned by (partition keys, ordering) with
     ``repartitionByRange``; rows with equal keys and ordering values always land in the same
     range, so no group of peers is split, and ranges follow each other in window order;
  2. the ranking is computed inside each (group, range) slice: positions by sorting each range
     in place and numbering its rows, peer-based rankings with an ordinary window;
  3. rows (and distinct ordering values) are counted per slice and turned into per-slice
     offsets with a window; there are at most ``#hot groups + #ranges`` slices, so this table
     is small by construction and is broadcast back to the slices. The sliced rows are
     checkpointed once, because the range boundaries come from a sample and must not be drawn
     twice.

The results equal Spark's ``row_number``, ``rank``, ``dense_rank``, ``ntile``, ``cume_dist``
and ``percent_rank`` over ``Window.partitionBy(keys).orderBy(order)``, with the same column
types on both paths. Partition keys are compared null-safely (all-null keys form one
partition), as in a window.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daymart.operators.joins import BROADCAST_BYTE_LIMIT, BROADCAST_ROW_LIMIT, hot_keys, measured_size
from daymart.session import ensure_checkpoint_dir, shuffle_partitions

_G = "_rank_group"
_R = "_rank_range"
#: Distinct values of one window partition that a single task ranks.
VALUES_PER_TASK = 1_000_000


@dataclass(frozen=True)
class Outputs:
    """Names of the ranking columns to add; ``None`` leaves a column out."""

    row_number: str | None = None
    rank: str | None = None
    dense_rank: str | None = None
    cume_dist: str | None = None
    percent_rank: str | None = None
    ntile: tuple[str, int] | None = None
    group_rows: str | None = None
    # Running sums of this column by position: adds prefix_sum / prefix_count (sum and non-null
    # count from the group's first row to this row) and group_sum / group_count.
    prefix_of: str | None = None


def ranked(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    outputs: Outputs,
    num_ranges: int | None = None,
    rows_per_task: int | None = None,
) -> DataFrame:
    """Add ranking columns computed over ``partition_by`` / ``order_by`` without single-task
    partitions. ``order_by`` holds sort orders such as ``F.col('x').desc_nulls_last()``.

    Groups over ``rows_per_task`` rows (default: the average rows per shuffle partition) are
    range-split over ``num_ranges`` ranges; the others use a plain window. An explicit
    ``rows_per_task`` admits up to ``rows / rows_per_task`` hot groups.

    ``row_number`` and ``ntile`` follow the full ordering; give a unique ordering (a tie-break)
    when the numbering must be deterministic.
    """
    if not partition_by:
        return range_split_ranked(df, [], order_by, outputs, num_ranges)
    hot = hot_keys(df, partition_by, rows_per_task)
    if hot.isEmpty():
        return _by_window(df, partition_by, order_by, outputs)
    keys = F.broadcast(hot.select(*partition_by))
    on = [df[k].eqNullSafe(keys[k]) for k in partition_by]
    cold_rows = df.join(keys, on, "left_anti")
    hot_rows = df.join(keys, on, "left_semi")
    cold = _by_window(cold_rows, partition_by, order_by, outputs)
    split = range_split_ranked(hot_rows, partition_by, order_by, outputs, num_ranges)
    return cold.unionByName(split)


def ranked_by_value(
    df: DataFrame, partition_by: Sequence[str], value: str, order: Column, outputs: Outputs
) -> DataFrame:
    """Add ``rank``, ``dense_rank``, ``cume_dist`` or ``percent_rank`` by one column of ``df``.

    ``order`` is the sort order of column ``value``. Rows with one value rank alike, so only the
    number of rows for each value is ranked and joined back: the rows are never sorted, and a value
    that a large share of them holds is counted, not gathered. The ranks are copied to every task if
    measured small, else joined by a shuffle, where Spark splits skewed partitions.
    """
    keys = [*partition_by, value]
    ensure_checkpoint_dir(df.sparkSession)
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).checkpoint()
    outcome = Outputs(row_number="_place", prefix_of="_rows")
    placed = ranked(counts, partition_by, [order], outcome, rows_per_task=VALUES_PER_TASK)
    rank, total = F.col("prefix_sum") - F.col("_rows") + 1, F.col("group_sum")
    share = F.when(total == 1, F.lit(0.0)).otherwise((rank - 1).cast("double") / (total - 1).cast("double"))
    made = {
        outputs.rank: rank.cast("int"),
        outputs.dense_rank: F.col("_place").cast("int"),
        outputs.cume_dist: F.col("prefix_sum").cast("double") / total.cast("double"),
        outputs.percent_rank: share,
    }
    names = [name for name in made if name]
    ranks = placed.select(
        *(F.col(key).alias(f"_of_{key}") for key in keys), *(made[name].alias(name) for name in names)
    )
    rows, size = measured_size(ranks)
    if rows <= BROADCAST_ROW_LIMIT and size <= BROADCAST_BYTE_LIMIT:
        ranks = F.broadcast(ranks)
    same = [df[key].eqNullSafe(ranks[f"_of_{key}"]) for key in keys]
    return df.join(ranks, same).select(*(df[name] for name in df.columns), *names)


def _sum_type(df: DataFrame, column: str):
    """The type SUM gives for ``column``; prefix and group sums have it on both paths."""
    return df.select(F.sum(F.coalesce(F.col(column), F.lit(0)))).schema[0].dataType


def _by_window(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column], outputs: Outputs
) -> DataFrame:
    """The rankings with Spark's own window functions: one shuffle on the partition keys."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    whole = Window.partitionBy(*partition_by)
    extra: list[Column] = []
    if outputs.row_number:
        extra.append(F.row_number().over(w).cast("long").alias(outputs.row_number))
    if outputs.rank:
        extra.append(F.rank().over(w).cast("int").alias(outputs.rank))
    if outputs.dense_rank:
        extra.append(F.dense_rank().over(w).cast("int").alias(outputs.dense_rank))
    if outputs.cume_dist:
        extra.append(F.cume_dist().over(w).cast("double").alias(outputs.cume_dist))
    if outputs.percent_rank:
        extra.append(F.percent_rank().over(w).cast("double").alias(outputs.percent_rank))
    if outputs.ntile:
        name, buckets = outputs.ntile
        extra.append(F.ntile(buckets).over(w).cast("int").alias(name))
    if outputs.group_rows:
        extra.append(F.count(F.lit(1)).over(whole).cast("long").alias(outputs.group_rows))
    if outputs.prefix_of:
        sum_type = _sum_type(df, outputs.prefix_of)
        v = F.col(outputs.prefix_of)
        upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        extra += [
            F.sum(F.coalesce(v, F.lit(0))).over(upto).cast(sum_type).alias("prefix_sum"),
            F.count(v).over(upto).cast("long").alias("prefix_count"),
            F.sum(F.coalesce(v, F.lit(0))).over(whole).cast(sum_type).alias("group_sum"),
            F.count(v).over(whole).cast("long").alias("group_count"),
        ]
    return df.select(*[F.col(c) for c in df.columns], *extra)


def range_split_ranked(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    outputs: Outputs,
    num_ranges: int | None,
) -> DataFrame:
    """The rankings of few, large groups by range splitting (see the module text). Every
    group of ``df`` is split, so the caller keeps ``df`` to the hot groups."""
    spark = df.sparkSession
    n = num_ranges or shuffle_partitions(spark)
    data_cols = df.columns
    keyed = df.withColumn(_G, F.struct(*[F.col(k) for k in partition_by]))
    range_order = [F.col(k).asc_nulls_first() for k in partition_by] + list(order_by)
    sliced = keyed.repartitionByRange(n, *range_order).withColumn(_R, F.spark_partition_id())

    w = Window.partitionBy(_G, _R).orderBy(*order_by)
    need_rn = outputs.row_number or outputs.ntile
    need_rank = outputs.rank or outputs.percent_rank
    by_position = not (need_rank or outputs.dense_rank or outputs.cume_dist or outputs.prefix_of)
    local = sliced
    if by_position:
        # Positions only: sort each range in place and number its rows in order; the id of a
        # row minus the smallest id of its slice is its position there. No second shuffle.
        local = local.sortWithinPartitions(*range_order).withColumn(
            "_mid", F.monotonically_increasing_id()
        )
    elif need_rn:
        local = local.withColumn("_lrn", F.row_number().over(w))
    if need_rank:
        local = local.withColumn("_lrk", F.rank().over(w))
    if outputs.dense_rank:
        local = local.withColumn("_ldr", F.dense_rank().over(w))
    if outputs.prefix_of:
        upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        v = F.col(outputs.prefix_of)
        local = local.withColumn("_lps", F.sum(F.coalesce(v, F.lit(0))).over(upto))
        local = local.withColumn("_lpc", F.count(v).over(upto))
    if outputs.cume_dist:
        # Default frame with an ordering: RANGE UNBOUNDED PRECEDING .. CURRENT ROW (peers included).
        local = local.withColumn("_lle", F.count(F.lit(1)).over(w))

    # The range boundaries come from sampling the input, so two evaluations of the slicing could
    # disagree. The sliced rows are materialised once in the shared checkpoint folder; counts and
    # results are both read from that copy, which also cuts the lineage for executor loss.
    ensure_checkpoint_dir(spark)
    local = local.checkpoint(eager=True)

    slice_aggs = [F.count(F.lit(1)).alias("_n")]
    if by_position:
        slice_aggs.append(F.min("_mid").alias("_mid0"))
    if outputs.dense_rank:
        slice_aggs.append(F.max("_ldr").alias("_nd"))
    if outputs.prefix_of:
        slice_aggs.append(F.sum(F.coalesce(F.col(outputs.prefix_of), F.lit(0))).alias("_ss"))
        slice_aggs.append(F.count(outputs.prefix_of).alias("_sc"))
    slices = local.groupBy(_G, _R).agg(*slice_aggs)
    before = Window.partitionBy(_G).orderBy(_R).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(_G)
    offsets = slices.select(
        _G,
        _R,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
        F.sum("_n").over(whole).alias("_tot"),
        *([F.col("_mid0")] if by_position else []),
        *(
            [F.coalesce(F.sum("_nd").over(before), F.lit(0)).alias("_doff")]
            if outputs.dense_rank
            else []
        ),
        *(
            [
                F.coalesce(F.sum("_ss").over(before), F.lit(0)).alias("_soff"),
                F.coalesce(F.sum("_sc").over(before), F.lit(0)).alias("_coff"),
                F.sum("_ss").over(whole).alias("_gs"),
                F.sum("_sc").over(whole).alias("_gc"),
            ]
            if outputs.prefix_of
            else []
        ),
    )
    # At most (#groups + #ranges) rows: few groups reach this path.
    joined = local.join(F.broadcast(offsets), [_G, _R])
    if by_position:
        joined = joined.withColumn("_lrn", F.col("_mid") - F.col("_mid0") + 1)

    extra: list[Column] = []
    rn = F.col("_lrn") + F.col("_off") if need_rn else None
    rk = F.col("_lrk") + F.col("_off") if need_rank else None
    tot = F.col("_tot")
    if outputs.row_number:
        extra.append(rn.cast("long").alias(outputs.row_number))
    if outputs.rank:
        extra.append(rk.cast("int").alias(outputs.rank))
    if outputs.dense_rank:
        extra.append((F.col("_ldr") + F.col("_doff")).cast("int").alias(outputs.dense_rank))
    if outputs.cume_dist:
        extra.append(
            ((F.col("_lle") + F.col("_off")).cast("double") / tot.cast("double")).alias(
                outputs.cume_dist
            )
        )
    if outputs.percent_rank:
        extra.append(
            F.when(tot == 1, F.lit(0.0))
            .otherwise((rk - 1).cast("double") / (tot - 1).cast("double"))
            .alias(outputs.percent_rank)
        )
    if outputs.ntile:
        name, buckets = outputs.ntile
        extra.append(ntile_of(rn, tot, buckets).alias(name))
    if outputs.group_rows:
        extra.append(tot.cast("long").alias(outputs.group_rows))
    if outputs.prefix_of:
        sum_type = _sum_type(df, outputs.prefix_of)
        extra += [
            (F.col("_lps") + F.col("_soff")).cast(sum_type).alias("prefix_sum"),
            (F.col("_lpc") + F.col("_coff")).cast("long").alias("prefix_count"),
            F.col("_gs").cast(sum_type).alias("group_sum"),
            F.col("_gc").cast("long").alias("group_count"),
        ]
    return joined.select(*[F.col(c) for c in data_cols], *extra)


def ntile_of(position: Column, total: Column, buckets: int) -> Column:
    """NTILE group of the 1-based ``position`` among ``total`` rows: groups differ in size by at
    most one and the lower-numbered groups take the extra rows."""
    q = F.floor(total / buckets)
    r = total - q * buckets
    big = r * (q + 1)
    return (
        F.when(position <= big, F.floor((position - 1) / (q + 1)) + 1)
        .otherwise(r + F.floor((position - big - 1) / q) + 1)
        .cast("int")
    )
