"""Tables whose partitions are replaced by pointing the catalog to new folders."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daymart.plans import marts, order_state
from daymart.plans.corrections import TOTALS, build_totals, changed_days, correct_order_day
from daymart.session import fresh_name
from daymart.sources import versioned
from daymart.sources.schemas import ORDER_FACTS
from daymart.sources.warehouse import read_table


@pytest.fixture(scope="module")
def orders(spark, small_root):
    return read_table(spark, small_root, "order_facts").where(F.col("dt").between("20231101", "20231105")).cache()


def exchanges(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_partitions_are_replaced_emptied_and_left_alone(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "x int, dt string")
    table = fresh_name("parts")
    versioned.create_versioned(spark, table, rows.schema)
    versioned.replace_partitions(rows, table, [])
    kept = {path for path in spark.table(table).inputFiles() if "dt=c" in path}
    own = spark.table(table).where("dt = 'b'").withColumn("x", F.col("x") + 10)
    versioned.replace_partitions(own, table, ["a", "b"])
    assert {tuple(row) for row in spark.table(table).collect()} == {(12, "b"), (3, "c")}
    assert kept < set(spark.table(table).inputFiles())


def test_stopped_merge_loses_no_order_and_is_completed_by_a_rerun(spark, orders):
    """The merge stops before, or halfway through, publishing its partitions."""
    day = F.col("dt") == "20231105"
    whole, stopped = fresh_name("state"), fresh_name("state")
    for table in (whole, stopped):
        order_state.merge_into_state(spark, table, orders.where(~day))
    order_state.merge_into_state(spark, whole, orders.where(day))
    before = order_state.read_order_state(spark, stopped).collect()
    path, found, _ = order_state.stage_merge(spark, stopped, orders.where(day))
    assert len(found) > 2
    assert sorted(order_state.read_order_state(spark, stopped).collect()) == sorted(before)
    versioned.publish_partitions(spark, stopped, path, found[: len(found) // 2], by="first_dt")
    ids = {row["order_id"] for row in order_state.read_order_state(spark, stopped).collect()}
    assert ids >= {row["order_id"] for row in before}
    order_state.merge_into_state(spark, stopped, orders.where(day))
    states = [sorted(order_state.read_order_state(spark, table).collect()) for table in (whole, stopped)]
    assert states[0] == states[1]


def test_merging_a_day_does_not_shuffle_the_state(spark, orders):
    table = fresh_name("state")
    order_state.merge_into_state(spark, table, orders.where("dt < '20231105'"))
    state, incoming = spark.table(table), orders.where("dt = '20231105'")
    merged = exchanges(order_state.merged_orders(state, incoming))
    assert merged.count("Exchange") == 1 and "REPARTITION_BY_NUM" in merged
    touched = exchanges(order_state.touched_days(state, incoming))
    side = touched[touched.index("SortMergeJoin"):]
    assert "Exchange" not in side[: side.index("REPARTITION_BY_NUM")].rsplit("Exchange", 1)[0]


def test_correcting_a_day_writes_only_days_that_can_change(spark, orders):
    day = "20231102"
    on = F.col("dt") == day
    table, totals, fresh = (fresh_name(x) for x in ("orders", "totals", "totals"))
    versioned.create_versioned(spark, table, ORDER_FACTS)
    for name in (totals, fresh):
        versioned.create_versioned(spark, name, T.StructType.fromDDL(TOTALS))
    # Made up: the day came with half its orders.
    versioned.replace_partitions(orders.where(~on | (F.col("order_id") % 2 == 0)), table, [])
    build_totals(spark, table, totals)
    first = {path for path in spark.table(totals).inputFiles() if "dt=20231101" in path}
    days = correct_order_day(spark, table, totals, orders.where(on), day)
    assert day in days and "20231101" not in days and first <= set(spark.table(totals).inputFiles())
    build_totals(spark, table, fresh)
    for _ in range(2):
        assert sorted(spark.table(totals).collect()) == sorted(spark.table(fresh).collect())
        correct_order_day(spark, table, totals, orders.where(on), day)


def test_days_that_a_correction_can_change(spark):
    rows = lambda pairs: spark.createDataFrame(pairs, "order_id int, dt string")
    before = rows([(1, "1"), (1, "2"), (2, "2"), (2, "4"), (3, "3"), (4, "1"), (5, "5")])
    after = rows([(1, "1"), (2, "4"), (3, "2"), (3, "3"), (4, "1"), (4, "2"), (5, "5")])
    assert changed_days(before, after, "2") == ["2", "3", "4"]


def test_merchant_mart_rebuilds_single_days(spark, small_root):
    names = ("poi_daily", "order_facts", "entry_events", "poi_reviews")
    full = [read_table(spark, small_root, name).where("dt between '20231101' and '20231103'") for name in names]
    table = fresh_name("mart")
    marts.rebuild_merchant_mart(table, full)
    before = spark.table(table).where("dt = '20231101'").collect()
    marts.rebuild_merchant_mart(table, [part.where("dt <> '20231103'") for part in full], ["20231102", "20231103"])
    assert versioned.partition_keys(spark, table) == {"20231101", "20231102"}
    assert sorted(spark.table(table).where("dt = '20231101'").collect(), key=str) == sorted(before, key=str)


def test_state_gets_buckets_for_its_rows(spark, small_root, monkeypatch):
    monkeypatch.setattr(order_state, "BUCKET_ROWS", 1000)
    orders = read_table(spark, small_root, "order_facts")
    day, table = F.col("dt") < "20231110", fresh_name("state")
    order_state.merge_into_state(spark, table, orders.where(day))
    buckets = order_state.bucket_count(spark, table, orders.limit(1))
    assert buckets == -(-orders.where(day).count() // 1000) > order_state.STATE_BUCKETS - 1
    order_state.merge_into_state(spark, table, orders.where(~day))
    whole = fresh_name("state")
    order_state.merge_into_state(spark, whole, orders, 8)
    rows = [sorted(map(str, order_state.read_order_state(spark, t).collect())) for t in (table, whole)]
    assert rows[0] == rows[1]
