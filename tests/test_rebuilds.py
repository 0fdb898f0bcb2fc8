"""Rebuilding days: emptied partitions, late merges, the scheduled run, strict JSON, layouts."""

import pytest
from pyspark.sql import functions as F

from daymart.functions.json_paths import json_text
from daymart.plans import daily_batch, layouts, order_state
from daymart.plans.joins import city_daily_order_report
from daymart.sources.partitioned import write_partitioned
from daymart.sources.warehouse import read_table

DAY = "20231101"


def test_a_rebuilt_day_without_rows_is_emptied(spark, tmp_path):
    path = f"{tmp_path}/t"
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "x int, dt string")
    write_partitioned(rows, path)
    write_partitioned(rows.where("dt = 'b'"), path, rebuilt=["a", "b"])
    assert sorted(row["dt"] for row in spark.read.parquet(path).collect()) == ["b", "c"]


def test_days_merged_out_of_order_keep_one_row_per_order(spark, small_root):
    orders = read_table(spark, small_root, "order_facts").where(F.col("dt").between("20231101", "20231104"))
    for name, days in (("late", (3, 1, 4, 2)), ("ordered", (1, 2, 3, 4))):
        for day in days:
            order_state.merge_into_state(spark, f"{name}_state", orders.where(F.col("dt") == f"2023110{day}"))
    late, ordered = (order_state.read_order_state(spark, f"{x}_state") for x in ("late", "ordered"))
    assert late.count() == late.select("order_id").distinct().count()
    assert late.exceptAll(ordered).count() == ordered.exceptAll(late).count() == 0


def test_scheduled_run_resumes_with_the_full_history(spark, small_root, tmp_path):
    base = str(tmp_path)
    daily_batch.backfill(spark, small_root, base, DAY)
    with pytest.raises(RuntimeError):
        daily_batch.daily_batch(spark, small_root, base, DAY, fail_after=daily_batch.STEPS[2])
    steps = {row["step"]: row for row in daily_batch.daily_batch(spark, small_root, base, DAY).collect()}
    assert [steps[x]["status"] for x in daily_batch.STEPS] == ["skipped"] * 3 + ["ran"] * (len(steps) - 3)
    report = spark.read.parquet(f"{base}/reports/city_daily_orders").where(F.col("dt") == DAY)
    expected = city_daily_order_report(
        read_table(spark, small_root, "order_facts"), read_table(spark, small_root, "city_dim")
    ).where(F.col("dt") == DAY)
    assert report.select(F.sum("orders")).first() == expected.select(F.sum("orders")).first()
    assert steps["city_daily_orders"]["rows"] == expected.count()


def test_malformed_json_gives_null(spark):
    texts = ['{"a": 1}', '{"a": 1} junk', '{"a": 1}}', "{'a': 1}", '{"a": 1', "", None]
    texts += ['{"a":1}] [2', '{"a":1}],[2', '{"a":1}},{"b":2', '{"a":1},{"a":2}', '{"a":1},"b":2', '{"a":1}}{', "[1", "1]"]
    rows = spark.createDataFrame([(text,) for text in texts], "doc string")
    assert [row[0] for row in rows.select(json_text(F.col("doc"), "$.a")).collect()] == ["1"] + [None] * 14


def test_merchants_stay_together_and_in_order(spark, small_root):
    laid = layouts.run_orders_distributed_sorted(spark, small_root)
    parts = laid.rdd.glom().map(lambda rows: [(row["poi_id"], row["submitted_at"]) for row in rows]).collect()
    seen = [poi for part in parts for poi in {poi for poi, _ in part}]
    assert len(seen) == len(set(seen))
    assert all([x[1] for x in part] == sorted(x[1] for x in part) for part in parts)
