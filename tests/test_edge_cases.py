"""Hand-worked edge cases on small made-up tables."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import functions as F

from daymart.operators.joins import skew_join
from daymart.plans.entries import entry_detail_null_or_empty
from daymart.plans.marts import user_spend_ranking
from daymart.plans.merchants import merchant_first_signing, merchant_top_quintile_revenue
from daymart.plans.orders import (
    city_price_percentile_approx,
    city_price_percentile_exact,
    merchant_high_revenue_days,
    merchant_hot_key_report,
)
from daymart.plans.users import cumulative_in_period
from daymart.sources.schemas import ORDER_FACTS, POI_DAILY, USER_DAILY_ORDERS

TS = dt.datetime(2023, 11, 1, 12, 0, tzinfo=dt.timezone.utc)


def orders_df(spark, rows):
    """rows: (order_id, poi_id, city_id, price, dt)"""
    full = [
        (oid, poi, 1, city, None if p is None else decimal.Decimal(p), None, "paid", TS, day)
        for oid, poi, city, p, day in rows
    ]
    return spark.createDataFrame(full, ORDER_FACTS)


def test_null_and_empty_details(spark):
    df = spark.createDataFrame(
        [("20231101", None), ("20231101", ""), ("20231101", " "), ("20231101", "a")],
        "dt string, entry_detail string",
    )
    r = entry_detail_null_or_empty(df).first()
    assert (r.rows, r.null_details, r.empty_details, r.blank_details, r.non_null_details) == (4, 1, 1, 1, 3)


def test_percentiles_interpolate_and_approximate(spark):
    df = orders_df(spark, [(i, 1, 1, f"{i}.00", "20231101") for i in range(1, 5)])
    assert city_price_percentile_exact(df).first().p50 == 2.5
    assert city_price_percentile_approx(df).first().p50 == decimal.Decimal("2.00")


def test_having_is_strictly_greater(spark):
    df = orders_df(spark, [(1, 1, 1, "10000.00", "20231101"), (2, 2, 1, "10000.01", "20231101")])
    assert [r.poi_id for r in merchant_high_revenue_days(df).collect()] == [2]


def test_top_fifth(spark):
    rows, oid = [], 0
    for poi, n in zip(range(1, 7), [6, 5, 4, 3, 2, 1]):
        for _ in range(n):
            oid += 1
            rows.append((oid, poi, 1, "10.00", "20231101"))
    rows.append((999, 50, 2, "10.00", "20231101"))
    got = {r.city_id: r.top_revenue for r in merchant_top_quintile_revenue(orders_df(spark, rows)).collect()}
    assert got == {1: decimal.Decimal("110.00"), 2: decimal.Decimal("10.00")}


def test_seven_day_period(spark):
    start = dt.date(2023, 11, 1)
    days = [start + dt.timedelta(days=i) for i in range(8)]
    rows = [(1, d, 1, d.strftime("%Y%m%d")) for d in days]
    df = spark.createDataFrame(rows, USER_DAILY_ORDERS)
    got = sorted(r.ord_num_7 for r in cumulative_in_period(df, "20231101").collect())
    assert got == [1, 2, 3, 4, 5, 6, 7]


def test_first_signing_depends_on_zone(spark):
    df = spark.createDataFrame([(1, "20231231", "p", 1, None, 1704067199, 1)], POI_DAILY)
    assert merchant_first_signing(df, "UTC").first().first_signing_pois == 1
    assert merchant_first_signing(df, "Asia/Shanghai").first().first_signing_pois == 0


def test_self_join_with_null_key(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], "key string, id int")
    assert skew_join(df, df, ["key"]).count() == 5
    assert skew_join(df, df, ["key"], rows_per_task=1).count() == 5


def test_period_reduction_equals_full_reduction(spark, odd_root):
    from daymart.operators.dedup import orders_as_placed, orders_dated_between
    from daymart.sources.warehouse import read_table

    o = read_table(spark, odd_root, "order_facts")
    for first, last in [("20231101", "20231101"), ("20231110", "20231130"), ("20231001", "20231203")]:
        full = orders_as_placed(o).where(F.col("dt").between(first, last))
        assert sorted(orders_dated_between(o, first, last).collect()) == sorted(full.collect())


def test_hot_keys_are_counted_per_day_and_include_null(spark):
    rows = [(1, None, 1, "1", "20231101"), (2, None, 1, "1", "20231101")]
    rows += [(3, 7, 1, "1", "20231101"), (4, 8, 1, "1", "20231101")]
    rows += [(5, 7, 1, "1", "20231102"), (5, 7, 1, "1", "20231102")]
    got = {
        (r.dt, r.poi_id): (r.rows, r.day_rows, r.share)
        for r in merchant_hot_key_report(orders_df(spark, rows), min_share=0.25).collect()
    }
    # A share equal to the bound is not over it; row copies count, as they load a task.
    assert got == {("20231101", None): (2, 4, 0.5), ("20231102", 7): (2, 2, 1.0)}


def test_users_with_equal_spend_share_their_ranks(spark):
    spends = {1: "5.00", 2: "9.00", 3: "9.00", 4: None, None: "7.00"}
    rows = [
        (order, 1, user, 1, price and decimal.Decimal(price), None, "paid", TS, "20231101")
        for order, (user, price) in enumerate(spends.items())
    ]
    got = sorted(tuple(r)[:1] + tuple(r)[2:] for r in user_spend_ranking(spark.createDataFrame(rows, ORDER_FACTS)).collect())
    assert got == [(1, 3, 2, 3, 0.5, 1 / 3), (2, 1, 1, 1, 1.0, 2 / 3), (3, 1, 1, 2, 1.0, 2 / 3), (4, 4, 3, 4, 0.25, 0.0)]
