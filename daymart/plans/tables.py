"""Table-building jobs: the user daily mart, partition rewrites and partitioned scans. Each writes
Parquet under a folder it is given and reads the result back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymart.functions.dates import day_key_to_date, day_keys
from daymart.operators.dedup import orders_as_placed, orders_dated_between
from daymart.plans import sql
from daymart.session import fresh_dir
from daymart.sources.partitioned import write_partitioned
from daymart.sources.schemas import ENTRY_EVENTS, USER_DAILY_ORDERS
from daymart.sources.warehouse import read_table


def user_daily_mart(order_facts: DataFrame, days: list[str] | None = None) -> DataFrame:
    """Per user and order day: the number of orders (orders dated by their first day, with the
    largest non-null user of that day; orders without a user are left out)."""
    if days:
        orders = orders_dated_between(order_facts, min(days), max(days), ["user_id"])
        orders = orders.where(F.col("dt").isin(*days))
    else:
        orders = orders_as_placed(order_facts, ["user_id"])
    orders = orders.where(F.col("user_id").isNotNull())
    counts = orders.groupBy("user_id", "dt").agg(F.count(F.lit(1)).alias("ord_num"))
    return counts.select("user_id", day_key_to_date(F.col("dt")).alias("ord_time"), "ord_num", "dt")


def write_user_daily_mart(order_facts: DataFrame, path: str, days: list[str] | None = None):
    """Build the mart (all days, or only ``days``) into the dt-partitioned table at ``path``,
    replacing only the partitions that are rebuilt."""
    mart = user_daily_mart(order_facts, days)
    write_partitioned(mart, path, rebuilt=days or ())


def read_user_daily_mart(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(USER_DAILY_ORDERS).parquet(path).select(*USER_DAILY_ORDERS.names)


def run_user_daily_order_mart(spark: SparkSession, root: str) -> DataFrame:
    path = f"{fresh_dir(spark, 'user-daily-mart')}/mart"
    write_user_daily_mart(read_table(spark, root, "order_facts"), path)
    return read_user_daily_mart(spark, path)


USER_DAILY_ORDER_MART_SQL = f"""
WITH {sql.ORDERS_AS_PLACED}
SELECT user_id, CAST(strptime(dt, '%Y%m%d') AS DATE) AS ord_time, count(*) AS ord_num, dt
FROM orders_as_placed WHERE user_id IS NOT NULL GROUP BY user_id, dt
"""


# --- partition rewrites and scans ----------------------------------------------------------


def merchant_order_summary(order_facts: DataFrame, distinct_orders: bool = False) -> DataFrame:
    orders = F.count_distinct("order_id") if distinct_orders else F.count(F.lit(1))
    return order_facts.groupBy("dt", "poi_id").agg(orders.alias("orders"))


def rewrite_summary_days(order_facts: DataFrame, path: str, first: str, last: str) -> None:
    """Recompute days ``first``..``last`` of the summary at ``path`` with distinct order counts
    and overwrite exactly those partitions (dynamic partition overwrite)."""
    days = order_facts.where(F.col("dt").between(first, last))
    write_partitioned(
        merchant_order_summary(days, distinct_orders=True), path, rebuilt=day_keys(first, last)
    )


def run_daily_summary_partition_rewrite(spark: SparkSession, root: str) -> DataFrame:
    order_facts = read_table(spark, root, "order_facts")
    path = f"{fresh_dir(spark, 'merchant-summary')}/summary"
    write_partitioned(merchant_order_summary(order_facts), path, mode="replace_all")
    rewrite_summary_days(order_facts, path, "20231110", "20231112")
    return spark.read.schema("poi_id bigint, orders bigint, dt string").parquet(path).select(
        "dt", "poi_id", "orders"
    )


DAILY_SUMMARY_PARTITION_REWRITE_SQL = """
SELECT dt, poi_id,
       CASE WHEN dt BETWEEN '20231110' AND '20231112' THEN count(DISTINCT order_id)
            ELSE count(*) END AS orders
FROM order_facts GROUP BY dt, poi_id
"""


def write_by_day(df: DataFrame, path: str) -> None:
    """Write a table partitioned by ``dt``, one folder per day."""
    write_partitioned(df, path, mode="replace_all")


def scan_day(spark: SparkSession, path: str, schema, day: str) -> DataFrame:
    """Read one day of a dt-partitioned table; the filter prunes the other partitions."""
    return spark.read.schema(schema).parquet(path).where(F.col("dt") == day).select(*schema.names)


def run_day_partition_scan(spark: SparkSession, root: str, day: str = "20231115") -> DataFrame:
    path = f"{fresh_dir(spark, 'entry-log')}/entry_events"
    write_by_day(read_table(spark, root, "entry_events"), path)
    return scan_day(spark, path, ENTRY_EVENTS, day)


DAY_PARTITION_SCAN_SQL = "SELECT * FROM entry_events WHERE dt = '20231115'"
