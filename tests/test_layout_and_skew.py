"""Row layouts in written files, skew handling, and the plans the joins and scans get."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from daymart.operators.aggregates import totals_with_distinct
from daymart.operators.joins import hot_keys, join_small, measured_size, skew_join
from daymart.plans import joins, layouts, orders
from daymart.plans.layouts import file_layout
from daymart.session import conf_set, fresh_dir
from daymart.sources.layout import cluster_by, distribute_by, distribute_sort_by, sort_within
from daymart.sources.layout import write_layout
from daymart.sources.schemas import ORDER_FACTS
from daymart.sources.warehouse import read_table


def _files(spark, path, schema=None):
    rows = file_layout(spark, path, schema).collect()
    by_file = defaultdict(list)
    for r in rows:
        by_file[r.file_path].append(r)
    return by_file


def test_sorted_within_and_distributed_layouts(spark, small_root):
    o = read_table(spark, small_root, "order_facts")
    cases = {
        "sort": sort_within(o, ["submitted_at"]),
        "dist": distribute_by(o, ["poi_id"]),
        "dist_sort": distribute_sort_by(o, ["poi_id"], ["submitted_at"]),
        "cluster": cluster_by(o, ["poi_id"]),
    }
    for name, df in cases.items():
        path = fresh_dir(spark, f"test-{name}")
        write_layout(df, path)
        files = _files(spark, path)
        assert sum(len(v) for v in files.values()) == o.count()
        if name in ("sort", "dist_sort"):
            for rows in files.values():
                ts = [r.submitted_at for r in rows]
                assert ts == sorted(ts)
        if name != "sort":
            owner = {}
            for f, rows in files.items():
                for r in rows:
                    assert owner.setdefault(r.poi_id, f) == f
        if name == "cluster":
            for rows in files.values():
                ids = [r.poi_id for r in rows]
                assert ids == sorted(ids)


def test_positions_follow_from_the_sorted_files(spark, small_root):
    path = fresh_dir(spark, "test-global")
    layouts.write_globally_sorted(read_table(spark, small_root, "order_facts"), path)
    rows = layouts.read_positioned(spark, path, ORDER_FACTS).collect()
    rows.sort(key=lambda row: row["pos"])
    assert [row["pos"] for row in rows] == list(range(1, len(rows) + 1))
    order = [(row["original_price"] is None, -(row["original_price"] or 0), row["order_id"], row["dt"]) for row in rows]
    assert order == sorted(order)
    assert len(spark.read.parquet(path).inputFiles()) > 2


def test_skew_join_salts_hot_keys_and_equals_plain_join(spark, small_root):
    o = read_table(spark, small_root, "order_facts")
    p = read_table(spark, small_root, "poi_daily")
    hot = hot_keys(o, ["poi_id"], rows_per_task=200).collect()
    assert any(r.poi_id == 100000001 and r._salts > 1 for r in hot)
    salted = joins.order_merchant_skew_join(o, p, rows_per_task=10)
    plain = joins.order_merchant_join(o, p)
    assert sorted(salted.collect()) == sorted(plain.collect())


def test_skew_join_spreads_the_hot_merchant(spark, small_root):
    o = read_table(spark, small_root, "order_facts").select("order_id", "poi_id", "dt")
    p = read_table(spark, small_root, "poi_daily").select("poi_id", "dt", "poi_name")
    joined = skew_join(o.where("poi_id = 100000001"), p, ["poi_id"], rows_per_task=100)
    with conf_set(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"), \
         conf_set(spark, "spark.sql.adaptive.enabled", "false"):
        tasks = joined.select(F.spark_partition_id().alias("t")).distinct().count()
    assert tasks > 1


def test_two_stage_aggregate_equals_one_stage(spark, small_root):
    o = read_table(spark, small_root, "order_facts")
    two = totals_with_distinct(o, ["poi_id"], "original_price", "user_id")
    one = o.groupBy("poi_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("original_price").alias("sum"),
        F.count_distinct("user_id").alias("distinct"),
    )
    assert sorted(two.select("poi_id", "rows", "sum", "distinct").collect()) == sorted(one.collect())


def test_join_strategies_in_plans(spark, small_root):
    o = read_table(spark, small_root, "order_facts")
    p = read_table(spark, small_root, "poi_daily")
    c = read_table(spark, small_root, "city_dim")

    def plan(df):
        return df._jdf.queryExecution().executedPlan().toString()

    assert "BroadcastHashJoin" in plan(joins.order_city_broadcast_join(o, c))
    assert "SortMergeJoin" in plan(joins.order_merchant_shuffle_join(o, p))
    comma = plan(joins.order_merchant_comma_join(o, p))
    assert "CartesianProduct" not in comma and "Join" in comma


def test_broadcast_needs_both_bounds(spark):
    small = spark.createDataFrame([(1, "ab"), (2, None), (3, "\u00e9\u00e9")], "k int, v string")
    big = spark.range(200).select((F.col("id") % 4).cast("int").alias("k"))
    # 16 bytes per row, 16 per int column, plus the UTF-8 bytes of the text: 2 + 0 + 4.
    assert measured_size(small) == (3, 3 * 32 + 6)

    def plan(df):
        return df._jdf.queryExecution().executedPlan().toString()

    with conf_set(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        fits = join_small(big, small, ["k"])
        too_wide = join_small(big, small, ["k"], max_bytes=50)
        too_long = join_small(big, small, ["k"], max_rows=2)
        assert "BroadcastHashJoin" in plan(fits)
        assert "BroadcastHashJoin" not in plan(too_wide)
        assert "BroadcastHashJoin" not in plan(too_long)
        assert fits.count() == too_wide.count() == too_long.count() == 150


def test_filters_reach_the_scan(spark, small_root):
    o = read_table(spark, small_root, "order_facts")
    with conf_set(spark, "spark.sql.maxMetadataStringLength", "10000"):
        plan = orders.orders_in_price_range(o)._jdf.queryExecution().executedPlan().toString()
        narrow = orders.order_count_variants(o)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThanOrEqual(dt,20231101)" in plan
    assert "ReadSchema: struct<user_id:bigint,original_price:decimal(18,2),dt:string>" in narrow
