"""Reports on order prices: orders of similar price, and percentiles of any period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daymart.functions.scalars import exact_mean
from daymart.operators.dedup import orders_as_placed
from daymart.operators.frames import near_value_totals
from daymart.operators.joins import join_small
from daymart.plans import sql
from daymart.session import fresh_name
from daymart.sources.versioned import create_versioned, replace_partitions
from daymart.sources.warehouse import read_table


def similar_price_orders(order_facts: DataFrame, width=5) -> DataFrame:
    """For every order, how many orders cost at most ``width`` more or less, itself included, and what was
    paid for these on average. Orders without a price are compared with each other only."""
    orders = orders_as_placed(order_facts, ["original_price", "actual_pay"])
    near = near_value_totals(orders, [], "original_price", width, width, ["actual_pay"])
    key = F.coalesce(F.col("original_price").cast("string"), F.lit("")).alias("price_key")
    figures = near.select(
        key, F.col("near_rows").alias("near_orders"),
        exact_mean(F.col("near_actual_pay"), F.col("near_actual_pay_rows")).alias("near_pay"),
    )
    return join_small(orders.select("order_id", "original_price", key), figures, ["price_key"]).drop("price_key")


SIMILAR_PRICE_ORDERS_SQL = """
WITH firsts AS (SELECT order_id, min(dt) AS dt FROM order_facts GROUP BY order_id),
orders AS (
    SELECT order_id, max(original_price) AS original_price, max(actual_pay) AS actual_pay
    FROM order_facts JOIN firsts USING (order_id, dt) GROUP BY order_id
), paid AS (
    SELECT original_price, count(*) AS n, sum(actual_pay) AS pay, count(actual_pay) AS n_paid
    FROM orders GROUP BY original_price
), near AS (
    SELECT a.original_price, sum(b.n) AS near_orders, sum(b.pay) AS pay, sum(b.n_paid) AS n_paid
    FROM paid a JOIN paid b ON b.original_price BETWEEN a.original_price - 5 AND a.original_price + 5
      OR (a.original_price IS NULL AND b.original_price IS NULL)
    GROUP BY a.original_price
)
SELECT order_id, o.original_price, CAST(near_orders AS BIGINT) AS near_orders,
       CASE WHEN n_paid > 0 THEN CAST(CAST((CAST(round(pay * 100) AS HUGEINT) * 20000 + n_paid)
           // (2 * n_paid) AS DECIMAL(30,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(22,6)) END AS near_pay
FROM orders o JOIN near ON o.original_price IS NOT DISTINCT FROM near.original_price
"""


def run_similar_price_orders(spark: SparkSession, root: str) -> DataFrame:
    return similar_price_orders(read_table(spark, root, "order_facts"))


PRICE_SUMMARY = "city_id int, price decimal(18,2), orders bigint, dt string"
PERIODS = (("20231001", "20231031"), ("20231101", "20231130"), ("20231106", "20231112"))
ACCURACY = 10_000


def price_summary(order_facts: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """Order prices of each day and city as few prices with the number of rows that each stands for.

    A day's n prices in ascending order are cut about every ``n / accuracy`` rows, and each part is told
    by its largest price. So the rows up to any price are known to within ``n / accuracy``. These errors
    add up over days just as the rows do, which keeps the share for any period.
    """
    counts = order_facts.where("original_price is not null").groupBy(
        "dt", "city_id", F.col("original_price").alias("price")
    ).agg(F.count("*").alias("orders"))
    of_day = Window.partitionBy("dt", "city_id")
    below = F.sum("orders").over(of_day.orderBy("price")) - F.col("orders")
    step = F.greatest(F.lit(1), F.floor(F.sum("orders").over(of_day) / accuracy))
    return (
        counts.withColumn("part", F.floor(below / step)).groupBy("dt", "city_id", "part")
        .agg(F.max("price").alias("price"), F.sum("orders").alias("orders"))
        .select("city_id", "price", "orders", "dt")
    )


def store_price_summary(
    table: str, order_facts: DataFrame, days: Sequence[str] | None = None, accuracy: int = ACCURACY
) -> None:
    """Store the summaries of ``days`` (or all) in ``table``, made if missing; others stay as they are."""
    create_versioned(order_facts.sparkSession, table, T.StructType.fromDDL(PRICE_SUMMARY))
    rows = order_facts.where(F.col("dt").isin(*days)) if days else order_facts
    replace_partitions(price_summary(rows, accuracy), table, days or [])


def period_price_percentiles(
    summaries: DataFrame, periods: Sequence[tuple[str, str]] = PERIODS, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Price percentiles per city over each period of days, both ends included, from stored summaries."""
    parts = []
    by_price = Window.partitionBy("city_id").orderBy("price")
    for first, last in periods:
        merged = summaries.where(F.col("dt").between(first, last)).groupBy("city_id", "price").agg(F.sum("orders").alias("orders"))
        ranked = merged.withColumn("upto", F.sum("orders").over(by_price)).withColumn(
            "priced", F.sum("orders").over(Window.partitionBy("city_id"))
        )
        reached = lambda p: F.min(F.when(F.col("upto") * 100 >= F.col("priced") * p, F.col("price"))).alias(f"p{p}")
        parts.append(
            ranked.groupBy("city_id").agg(F.max("priced").alias("priced"), *map(reached, percents))
            .select(F.lit(f"{first}~{last}").alias("dt_time"), "city_id", "priced", *(f"p{p}" for p in percents))
        )
    for part in parts[1:]:
        parts[0] = parts[0].unionByName(part)
    return parts[0]


def run_period_price_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Store the summaries of all days, then answer three periods from them."""
    table = fresh_name("price_summary")
    store_price_summary(table, read_table(spark, root, "order_facts"))
    return period_price_percentiles(spark.table(table))
