"""Day-key arithmetic over the day partitions of ``order_facts``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymart.functions.dates import date_to_day_key, day_key_to_date
from daymart.sources.warehouse import read_table


def day_key_shift(order_facts: DataFrame) -> DataFrame:
    """Per distinct day key: the date, keys 7 days after and before, and the same day of the
    previous month (clamped to that month's last day)."""
    days = order_facts.select("dt").distinct()
    day = day_key_to_date(F.col("dt"))
    return days.select(
        "dt",
        day.alias("day"),
        date_to_day_key(F.date_add(day, 7)).alias("plus_7"),
        date_to_day_key(F.date_sub(day, 7)).alias("minus_7"),
        date_to_day_key(F.add_months(day, -1)).alias("minus_1m"),
    )


DAY_KEY_SHIFT_SQL = """
WITH d AS (SELECT DISTINCT dt, CAST(strptime(dt, '%Y%m%d') AS DATE) AS day FROM order_facts)
SELECT dt, day, strftime(day + INTERVAL 7 DAY, '%Y%m%d') AS plus_7,
       strftime(day - INTERVAL 7 DAY, '%Y%m%d') AS minus_7,
       strftime(day - INTERVAL 1 MONTH, '%Y%m%d') AS minus_1m
FROM d
"""


def run_day_key_shift(spark: SparkSession, root: str) -> DataFrame:
    return day_key_shift(read_table(spark, root, "order_facts"))
