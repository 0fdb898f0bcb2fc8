"""Loads, partition rewrites, text and format round trips, catalog tables and compaction."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daymart.session import fresh_dir, fresh_name
from daymart.sources.compaction import compact
from daymart.sources.delimited import read_delimited, write_delimited
from daymart.sources.schemas import ORDER_FACTS
from daymart.plans.order_state import merge_into_state, read_order_state
from daymart.plans.tables import rewrite_summary_days, run_day_partition_scan

UTC = dt.timezone.utc


def _orders(spark, rows):
    return spark.createDataFrame(rows, ORDER_FACTS)


def _order(oid, day, status="paid", price="10.00", user=7):
    p = decimal.Decimal(price) if price is not None else None
    ts = dt.datetime(2023, 11, 1, 8, 30, 0, 123456, tzinfo=UTC)
    return (oid, 100000001, user, 1, p, p, status, ts, day)


def test_summary_rewrite_touches_only_named_days(spark):
    rows = [_order(1, "20231109"), _order(1, "20231109"), _order(2, "20231110"), _order(2, "20231110")]
    orders = _orders(spark, rows)
    path = f"{fresh_dir(spark, 'test-summary')}/s"
    orders.groupBy("dt", "poi_id").agg(F.count(F.lit(1)).alias("orders")).write.partitionBy(
        "dt"
    ).parquet(path)
    rewrite_summary_days(orders, path, "20231110", "20231112")
    got = {r.dt: r.orders for r in spark.read.schema("poi_id bigint, orders bigint, dt string").parquet(path).collect()}
    assert got == {"20231109": 2, "20231110": 1}


def test_latest_state_merged_day_by_day_equals_one_batch(spark):
    rows = [
        _order(1, "20231101", "paid"), _order(1, "20231103", "Delivered "),
        _order(2, "20231101", "submitted"), _order(2, "20231101", "paid"),
        _order(3, "20231102", "paid"), _order(3, "20231102", "cancelled"),
        _order(3, "20231102", "cancelled"),
    ]
    orders = _orders(spark, rows)
    one = fresh_name("state")
    merge_into_state(spark, one, orders)
    daily = fresh_name("state")
    for day in ["20231101", "20231102", "20231103", "20231103"]:
        merge_into_state(spark, daily, orders.where(F.col("dt") == day))
    a = sorted(read_order_state(spark, one).collect())
    b = sorted(read_order_state(spark, daily).collect())
    assert a == b
    got = {r.order_id: (r.order_status, r.first_dt, r.last_dt) for r in a}
    assert got == {
        1: ("delivered", "20231101", "20231103"),
        2: ("paid", "20231101", "20231101"),
        3: ("cancelled", "20231102", "20231102"),
    }


def test_partition_scan_reads_one_partition(spark, small_root):
    df = run_day_partition_scan(spark, small_root)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dt" in plan and "20231115" in plan


def test_compaction_meets_the_target_and_keeps_other_files(spark):
    rows = spark.range(200_000).select("id", F.rand(7).alias("v"), F.lit("20231101").alias("dt"))
    work = fresh_dir(spark, "test-compact")
    rows.repartition(30).write.partitionBy("dt").parquet(f"{work}/small")
    sizes = lambda name: sorted(map(os.path.getsize, glob.glob(f"{work}/{name}/dt=*/*.parquet")))
    target = sum(sizes("small")) // 5
    compact(spark, f"{work}/small", f"{work}/big", rows.schema, target_bytes=target)
    assert len(sizes("big")) == 5
    assert all(0.7 * target < size < 1.3 * target for size in sizes("big"))
    compact(spark, f"{work}/small", f"{work}/same", rows.schema, trigger_avg_bytes=1)
    assert len(sizes("same")) == 30
    for name in ("big", "same"):
        copy = spark.read.schema(rows.schema).parquet(f"{work}/{name}").select(*rows.columns)
        assert copy.exceptAll(spark.read.schema(rows.schema).parquet(f"{work}/small").select(*rows.columns)).isEmpty()
        assert copy.count() == 200_000


def test_write_delimited_reports_rejects(spark):
    df = spark.createDataFrame([(1, "ok"), (2, "bad\rvalue")], "id bigint, s string")
    work = fresh_dir(spark, "test-reject")
    rejects = write_delimited(df, f"{work}/lines", f"{work}/rejects")
    good, _ = read_delimited(spark, f"{work}/lines", df.schema)
    assert [r.id for r in rejects.collect()] == [2]
    assert [r.id for r in good.collect()] == [1]


def test_lines_are_parsed_once(spark, tmp_path):
    spark.createDataFrame([("1\t2",), ("x\t2",), ("1",)], "value string").write.text(f"{tmp_path}/lines")
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())])
    good, bad = read_delimited(spark, f"{tmp_path}/lines", schema)
    assert [tuple(r) for r in good.collect()] == [(1, 2)]
    assert sorted(r.reason for r in bad.collect()) == ["bad a", "field count"]
    for df in (good, bad):
        plan = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
        # A filter that splits the line would do so again for each of its checks.
        assert not [line for line in plan if "Filter" in line and "split(" in line]
