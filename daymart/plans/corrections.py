"""Correcting a past day of the order table, and the merchant totals built from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymart.operators.dedup import orders_as_placed, orders_dated_between
from daymart.sources.versioned import replace_partitions

TOTALS = "poi_id bigint, orders bigint, revenue decimal(28,2), dt string"
_VALUES = ["poi_id", "original_price"]


def merchant_day_totals(orders: DataFrame) -> DataFrame:
    """Orders and revenue per merchant and order day, of orders reduced to one row each."""
    return orders.groupBy("dt", "poi_id").agg(
        F.count("*").alias("orders"), F.sum("original_price").cast("decimal(28,2)").alias("revenue")
    ).select("poi_id", "orders", "revenue", "dt")


def build_totals(spark: SparkSession, orders_table: str, totals_table: str) -> None:
    """Build all days of the merchant totals."""
    replace_partitions(merchant_day_totals(orders_as_placed(spark.table(orders_table), _VALUES)), totals_table, [])


def changed_days(before: DataFrame, after: DataFrame, day: str) -> list[str]:
    """Order days whose totals can differ when only the rows of ``day`` were replaced.

    An order counts on its first day. So one that has rows before ``day`` stays as it was, and any other
    one with a row on ``day``, before or after, can appear, vanish or move between its first days.
    """
    on_day = lambda table: table.where(F.col("dt") == day).select("order_id")
    ids = on_day(before).union(on_day(after)).distinct()
    first = lambda table: table.join(ids, "order_id", "left_semi").groupBy("order_id").agg(F.min("dt").alias("dt"))
    days = first(before).union(first(after)).where(F.col("dt") >= day).select("dt").distinct()
    return sorted(row[0] for row in days.collect())


def correct_order_day(
    spark: SparkSession, orders_table: str, totals_table: str, corrected: DataFrame, day: str
) -> list[str]:
    """Replace ``day`` of the order table by ``corrected``, and the totals of the days that this changes.

    Returns these days. The totals are replaced first: as long as the order table still holds the faulty
    rows, a stopped correction finds the same days again when it is rerun.
    """
    faulty = spark.table(orders_table)
    corrected = corrected.select(*faulty.columns)
    fixed = faulty.where(F.col("dt") != day).unionByName(corrected)
    days = changed_days(faulty, fixed, day)
    if days:
        placed = orders_dated_between(fixed, days[0], days[-1], _VALUES).where(F.col("dt").isin(*days))
        replace_partitions(merchant_day_totals(placed), totals_table, days)
    replace_partitions(corrected, orders_table, [day])
    return days
