"""Order-to-merchant and order-to-city joins, each with the strategy its name states."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymart.operators.dedup import orders_as_placed
from daymart.operators.joins import join_small, join_sorted, skew_join
from daymart.plans import sql
from daymart.sources.warehouse import read_table

_ORDER_SIDE = ["order_id", "dt", "poi_id", "city_id", "original_price"]
_SNAPSHOT_SIDE = ["poi_id", "dt", "city_id", "poi_name"]
JOIN_COLUMNS = [
    "order_id", "dt", "poi_id", "order_city_id", "poi_city_id", "poi_name", "original_price",
]


def _sides(order_facts: DataFrame, poi_daily: DataFrame) -> tuple[DataFrame, DataFrame]:
    orders = order_facts.select(*_ORDER_SIDE).withColumnRenamed("city_id", "order_city_id")
    snaps = poi_daily.select(*_SNAPSHOT_SIDE).withColumnRenamed("city_id", "poi_city_id")
    return orders, snaps


def order_merchant_join(order_facts: DataFrame, poi_daily: DataFrame) -> DataFrame:
    """Inner join on (poi_id, dt); Catalyst picks the strategy from table statistics."""
    orders, snaps = _sides(order_facts, poi_daily)
    return orders.join(snaps, ["poi_id", "dt"]).select(*JOIN_COLUMNS)


ORDER_MERCHANT_JOIN_SQL = """
SELECT o.order_id, o.dt, o.poi_id, o.city_id AS order_city_id, p.city_id AS poi_city_id,
       p.poi_name, o.original_price
FROM order_facts o JOIN poi_daily p ON o.poi_id = p.poi_id AND o.dt = p.dt
"""


def run_order_merchant_join(spark: SparkSession, root: str) -> DataFrame:
    return order_merchant_join(
        read_table(spark, root, "order_facts"), read_table(spark, root, "poi_daily")
    )


def order_merchant_comma_join(order_facts: DataFrame, poi_daily: DataFrame) -> DataFrame:
    """The same join written as ``FROM a, b WHERE a.k = b.k``; the optimizer turns the filtered
    product into the equi-join (no Cartesian product is executed)."""
    spark = order_facts.sparkSession
    o_view, p_view = f"_orders_{id(order_facts)}", f"_snapshots_{id(poi_daily)}"
    order_facts.createOrReplaceTempView(o_view)
    poi_daily.createOrReplaceTempView(p_view)
    return spark.sql(
        f"""
        SELECT o.order_id, o.dt, o.poi_id, o.city_id AS order_city_id, p.city_id AS poi_city_id,
               p.poi_name, o.original_price
        FROM {o_view} o, {p_view} p
        WHERE o.poi_id = p.poi_id AND o.dt = p.dt
        """
    )


ORDER_MERCHANT_COMMA_JOIN_SQL = """
SELECT o.order_id, o.dt, o.poi_id, o.city_id AS order_city_id, p.city_id AS poi_city_id,
       p.poi_name, o.original_price
FROM order_facts o, poi_daily p WHERE o.poi_id = p.poi_id AND o.dt = p.dt
"""


def run_order_merchant_comma_join(spark: SparkSession, root: str) -> DataFrame:
    return order_merchant_comma_join(
        read_table(spark, root, "order_facts"), read_table(spark, root, "poi_daily")
    )


def order_merchant_shuffle_join(order_facts: DataFrame, poi_daily: DataFrame) -> DataFrame:
    """The join as a sort-merge join: both sides shuffled by key and streamed in key order."""
    orders, snaps = _sides(order_facts, poi_daily)
    return join_sorted(orders, snaps, ["poi_id", "dt"]).select(*JOIN_COLUMNS)


ORDER_MERCHANT_SHUFFLE_JOIN_SQL = ORDER_MERCHANT_JOIN_SQL


def run_order_merchant_shuffle_join(spark: SparkSession, root: str) -> DataFrame:
    return order_merchant_shuffle_join(
        read_table(spark, root, "order_facts"), read_table(spark, root, "poi_daily")
    )


def order_merchant_skew_join(
    order_facts: DataFrame, poi_daily: DataFrame, rows_per_task: int | None = None
) -> DataFrame:
    """The join with hot (merchant, day) keys salted over several tasks."""
    orders, snaps = _sides(order_facts, poi_daily)
    joined = skew_join(orders, snaps, ["poi_id", "dt"], rows_per_task)
    return joined.select(
        "l.order_id", "l.dt", "l.poi_id", "l.order_city_id", "r.poi_city_id", "r.poi_name",
        "l.original_price",
    )


ORDER_MERCHANT_SKEW_JOIN_SQL = ORDER_MERCHANT_JOIN_SQL


def run_order_merchant_skew_join(spark: SparkSession, root: str) -> DataFrame:
    return order_merchant_skew_join(
        read_table(spark, root, "order_facts"), read_table(spark, root, "poi_daily")
    )


def order_city_broadcast_join(order_facts: DataFrame, city_dim: DataFrame) -> DataFrame:
    """Orders joined to the city table, which is copied whole to every task after its rows and
    bytes are measured."""
    cities = city_dim.select("city_id", "city_name", "city_tier")
    orders = order_facts.select("order_id", "dt", "city_id", "original_price")
    return join_small(orders, cities, ["city_id"]).select(
        "order_id", "dt", "city_id", "original_price", "city_name", "city_tier"
    )


ORDER_CITY_BROADCAST_JOIN_SQL = """
SELECT o.order_id, o.dt, o.city_id, o.original_price, c.city_name, c.city_tier
FROM order_facts o JOIN city_dim c ON o.city_id = c.city_id
"""


def run_order_city_broadcast_join(spark: SparkSession, root: str) -> DataFrame:
    return order_city_broadcast_join(
        read_table(spark, root, "order_facts"), read_table(spark, root, "city_dim")
    )


def city_daily_order_report(order_facts: DataFrame, city_dim: DataFrame) -> DataFrame:
    """Per order day and city: orders, revenue, distinct merchants and users, city name, tier."""
    orders = orders_as_placed(order_facts)
    per_city = orders.groupBy("dt", "city_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("original_price").cast("decimal(28,2)").alias("revenue"),
        F.count_distinct("poi_id").alias("merchants"),
        F.count_distinct("user_id").alias("users"),
    )
    cities = city_dim.select("city_id", "city_name", "city_tier")
    return join_small(per_city, cities, ["city_id"], how="left").select(
        "dt", "city_id", "city_name", "city_tier", "orders", "revenue", "merchants", "users"
    )


CITY_DAILY_ORDER_REPORT_SQL = f"""
WITH {sql.ORDERS_AS_PLACED}
SELECT o.dt, o.city_id, c.city_name, c.city_tier, count(*) AS orders,
       CAST(sum(o.original_price) AS DECIMAL(28,2)) AS revenue,
       count(DISTINCT o.poi_id) AS merchants, count(DISTINCT o.user_id) AS users
FROM orders_as_placed o LEFT JOIN city_dim c ON o.city_id = c.city_id
GROUP BY o.dt, o.city_id, c.city_name, c.city_tier
"""


def run_city_daily_order_report(spark: SparkSession, root: str) -> DataFrame:
    return city_daily_order_report(
        read_table(spark, root, "order_facts"), read_table(spark, root, "city_dim")
    )
