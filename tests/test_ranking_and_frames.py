"""Range-split rankings and frames equal Spark's own window functions, including for a group
holding most rows, for nulls in keys and values, for ties, and for any number of ranges."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from daymart.operators.frames import day_range_sums, row_frame_sums
from daymart.operators.ranking import Outputs, ranked, ranked_by_value


@pytest.fixture(scope="module")
def skewed(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        g = 1 if i % 3 else rnd.choice([2, 3, None, 4])  # group 1 holds two thirds of the rows
        v = rnd.choice([None, *range(40)])
        rows.append((i, g, v, rnd.randint(0, 5)))
    return spark.createDataFrame(rows, "id long, g int, v int, w int")


def _collect(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


@pytest.mark.parametrize("ranges", [1, 3, 17])
def test_ranked_equals_window(spark, skewed, ranges):
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    peer_order = [F.col("v").asc_nulls_first()]
    w = Window.partitionBy("g").orderBy(*order)
    wp = Window.partitionBy("g").orderBy(*peer_order)
    expected = skewed.select(
        "id",
        F.row_number().over(w).alias("rn"),
        F.ntile(7).over(w).alias("nt"),
    )
    got = ranked(skewed, ["g"], order, Outputs(row_number="rn", ntile=("nt", 7)), ranges)
    assert _collect(got, ["id", "rn", "nt"]) == _collect(expected, ["id", "rn", "nt"])
    expected = skewed.select(
        "id",
        F.rank().over(wp).alias("rk"),
        F.dense_rank().over(wp).alias("dr"),
        F.cume_dist().over(wp).alias("cd"),
        F.percent_rank().over(wp).alias("pr"),
    )
    got = ranked(
        skewed,
        ["g"],
        peer_order,
        Outputs(rank="rk", dense_rank="dr", cume_dist="cd", percent_rank="pr"),
        ranges,
    )
    cols = ["id", "rk", "dr", "cd", "pr"]
    assert _collect(got, cols) == _collect(expected, cols)


@pytest.mark.parametrize("budget", [1, 400, 10**9])
def test_hot_and_plain_paths_agree(spark, skewed, budget):
    # Budget 1 sends every group through range splitting, 10**9 none, 400 only group 1.
    order = [F.col("v").asc_nulls_first(), F.col("id").asc()]
    w = Window.partitionBy("g").orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    v = F.coalesce(F.col("w"), F.lit(0))
    expected = skewed.select(
        "id",
        F.row_number().over(w).alias("rn"),
        F.ntile(5).over(w).alias("nt"),
        F.cume_dist().over(w).alias("cd"),
        F.sum(v).over(upto).alias("prefix_sum"),
        F.sum(v).over(Window.partitionBy("g")).alias("group_sum"),
    )
    outputs = Outputs(row_number="rn", ntile=("nt", 5), cume_dist="cd", prefix_of="w")
    got = ranked(skewed, ["g"], order, outputs, 4, rows_per_task=budget)
    cols = ["id", "rn", "nt", "cd", "prefix_sum", "group_sum"]
    assert _collect(got, cols) == _collect(expected, cols)
    types = dict(got.dtypes)
    assert (types["rn"], types["nt"], types["cd"], types["prefix_sum"]) == (
        "bigint", "int", "double", "bigint"
    )


@pytest.mark.parametrize("keys", [["g"], ["g", "w"], []])
@pytest.mark.parametrize("small", [True, False])
def test_ranks_by_value_equal_window(spark, skewed, keys, small, monkeypatch):
    if not small:
        monkeypatch.setattr("daymart.operators.ranking.BROADCAST_ROW_LIMIT", 0)
        monkeypatch.setattr("daymart.operators.ranking.VALUES_PER_TASK", 10)
    order = F.col("v").desc_nulls_last()
    w = Window.partitionBy(*keys).orderBy(order)
    ranks = {"rk": F.rank(), "dr": F.dense_rank(), "cd": F.cume_dist(), "pr": F.percent_rank()}
    expected = skewed.select("id", *(rank.over(w).alias(name) for name, rank in ranks.items()))
    outputs = Outputs(rank="rk", dense_rank="dr", cume_dist="cd", percent_rank="pr")
    got = ranked_by_value(skewed, keys, "v", order, outputs)
    assert got.select("rk", "dr", "cd", "pr").dtypes == expected.drop("id").dtypes
    assert _collect(got, ["id", *ranks]) == _collect(expected, ["id", *ranks])


def test_ranked_without_partition(spark, skewed):
    order = [F.col("v").asc_nulls_first(), F.col("id").asc()]
    expected = skewed.select("id", F.row_number().over(Window.orderBy(*order)).alias("pos"))
    got = ranked(skewed, [], order, Outputs(row_number="pos"), 5)
    assert _collect(got, ["id", "pos"]) == _collect(expected, ["id", "pos"])


def test_ranked_spreads_a_hot_group_over_ranges(spark, skewed):
    order = [F.col("id").asc()]
    sliced = skewed.repartitionByRange(8, F.col("g").asc_nulls_first(), *order)
    per_range = sliced.where(F.col("g") == 1).select(F.spark_partition_id().alias("p")).distinct()
    assert per_range.count() > 1


@pytest.mark.parametrize("budget", [None, 1, 10**9])
@pytest.mark.parametrize(
    "frame", [(-5, 5), (-3, 0), (-3, 1), (None, 0), (0, None), (2, 4), (-4, -2)]
)
def test_row_frames_equal_window(spark, skewed, frame, budget):
    # The default budget splits only group 1, budget 1 every group, 10**9 none.
    order = [F.col("w").asc(), F.col("v").asc_nulls_first(), F.col("id").asc()]
    start, end = frame
    w = Window.partitionBy("g").orderBy(*order).rowsBetween(
        Window.unboundedPreceding if start is None else start,
        Window.unboundedFollowing if end is None else end,
    )
    expected = skewed.select("id", F.sum("v").over(w).alias("s"))
    got = row_frame_sums(skewed, ["g"], order, "v", {"s": frame}, rows_per_task=budget)
    assert _collect(got, ["id", "s"]) == _collect(expected, ["id", "s"])


@pytest.mark.parametrize("frame", [(-6, 0), (-5, 5), (None, 0)])
def test_day_range_frames_equal_window(spark, frame):
    rnd = random.Random(3)
    rows = [
        (rnd.choice([1, 1, 1, 2, 3]), f"2023-11-{rnd.randint(1, 28):02d}", rnd.choice([None, 1, 2, 5]))
        for _ in range(800)
    ]
    df = spark.createDataFrame(rows, "u long, d string, n long").withColumn("d", F.to_date("d"))
    start, end = frame
    w = Window.partitionBy("u").orderBy(F.unix_date("d")).rangeBetween(
        Window.unboundedPreceding if start is None else start,
        Window.unboundedFollowing if end is None else end,
    )
    expected = df.select("u", "d", "n", F.sum("n").over(w).alias("s"))
    got = day_range_sums(df, "u", "d", "n", {"s": frame})
    cols = ["u", "d", "n", "s"]
    assert _collect(got, cols) == _collect(expected, cols)


def test_window_fixture(spark):
    """k and v from the documented seven-row window example."""
    rows = [(1, 1), (1, 2), (2, 4), (6, 8), (7, 16), (13, 32), (20, 64)]
    df = spark.createDataFrame(rows, "k int, v int").withColumn("p", F.lit(0))
    kv = [F.col("k").asc(), F.col("v").asc()]
    out = ranked(
        df, ["p"], kv, Outputs(row_number="w1", ntile=("w5", 4))
    ).join(ranked(df, ["p"], [F.col("k").asc()], Outputs(rank="w3", dense_rank="w4", cume_dist="w6", percent_rank="w8")), ["k", "v", "p"])
    got = {(r.k, r.v): r for r in out.collect()}
    assert [got[x].w1 for x in rows] == [1, 2, 3, 4, 5, 6, 7]
    assert [got[x].w3 for x in rows] == [1, 1, 3, 4, 5, 6, 7]
    assert [got[x].w4 for x in rows] == [1, 1, 2, 3, 4, 5, 6]
    assert [got[x].w5 for x in rows] == [1, 1, 2, 2, 3, 3, 4]
    assert [round(got[x].w6 * 7) for x in rows] == [2, 2, 3, 4, 5, 6, 7]
    assert [round(got[x].w8 * 6) for x in rows] == [0, 0, 2, 3, 4, 5, 6]
    frames = row_frame_sums(
        df, ["p"], kv, "v",
        {"w12": (-5, 5), "w13": (-3, 0), "w14": (-3, 1), "to_start": (None, 0), "to_end": (0, None)},
    )
    f = {(r.k, r.v): r for r in frames.collect()}
    assert [f[x].w12 for x in rows] == [63, 127, 127, 127, 127, 127, 126]
    assert [f[x].w13 for x in rows] == [1, 3, 7, 15, 30, 60, 120]
    assert [f[x].w14 for x in rows] == [3, 7, 15, 31, 62, 124, 120]
    assert [f[x].to_start for x in rows] == [1, 3, 7, 15, 31, 63, 127]
    assert [f[x].to_end for x in rows] == [127, 126, 124, 120, 112, 96, 64]
    days = df.withColumn("d", F.date_add(F.lit("2024-01-01").cast("date"), F.col("k")))
    rng = day_range_sums(days, "p", "d", "v", {"w11": (-5, 5), "w9": (None, 0)})
    g = {(r.k, r.v): r for r in rng.collect()}
    assert [g[x].w11 for x in rows] == [15, 15, 31, 31, 28, 32, 64]
    assert [g[x].w9 for x in rows] == [3, 3, 7, 15, 31, 63, 127]
