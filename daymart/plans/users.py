"""Per-user daily order windows over ``user_daily_orders``: cumulative, sliding and framed sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daymart.functions.dates import day_key_range
from daymart.operators.frames import UNBOUNDED, day_range_sums, row_frame_sums
from daymart.sources.warehouse import read_table



def user_row_order() -> list[Column]:
    """Rows of a user in window order; rows still tied after these are identical."""
    return [F.col("ord_time").asc(), F.col("dt").asc(), F.col("ord_num").asc_nulls_first()]


USER_COLUMNS = ["user_id", "ord_time", "dt", "ord_num"]


def cumulative_in_period(daily: DataFrame, begin: str = "20231101", days: int = 7) -> DataFrame:
    """Running total of each user's daily orders inside the ``days``-day period from ``begin``.

    Rows are kept when both the load day ``dt`` and the order day lie in the period; rows sharing
    an order day share one total (the default RANGE frame).
    """
    first, last = day_key_range(begin, days)
    kept = daily.where(
        F.col("dt").between(first, last)
        & F.col("ord_time").between(F.to_date(F.lit(first), "yyyyMMdd"), F.to_date(F.lit(last), "yyyyMMdd"))
    )
    framed = day_range_sums(kept, "user_id", "ord_time", "ord_num", {"ord_num_7": (UNBOUNDED, 0)})
    return framed.select(
        F.lit(f"{first}~{last}").alias("dt_time"), "user_id", "ord_time", "ord_num", "ord_num_7"
    )


USER_7DAY_CUMULATIVE_ORDERS_SQL = """
SELECT '20231101~20231107' AS dt_time, user_id, ord_time, ord_num,
       CAST(sum(ord_num) OVER (PARTITION BY user_id ORDER BY ord_time) AS BIGINT) AS ord_num_7
FROM user_daily_orders
WHERE dt BETWEEN '20231101' AND '20231107'
  AND ord_time BETWEEN DATE '2023-11-01' AND DATE '2023-11-07'
"""


def run_user_7day_cumulative_orders(spark: SparkSession, root: str) -> DataFrame:
    return cumulative_in_period(read_table(spark, root, "user_daily_orders"))


def user_orders_sliding_7day(daily: DataFrame) -> DataFrame:
    """Orders over the seven days ending on each row's order day."""
    out = day_range_sums(daily, "user_id", "ord_time", "ord_num", {"orders_7d": (-6, 0)})
    return out.select(*USER_COLUMNS, "orders_7d")


USER_ORDERS_SLIDING_7DAY_SQL = """
SELECT user_id, ord_time, dt, ord_num,
       CAST(sum(ord_num) OVER (PARTITION BY user_id ORDER BY ord_time
            RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS BIGINT) AS orders_7d
FROM user_daily_orders
"""


def run_user_orders_sliding_7day(spark: SparkSession, root: str) -> DataFrame:
    return user_orders_sliding_7day(read_table(spark, root, "user_daily_orders"))


def user_orders_range_frame(daily: DataFrame) -> DataFrame:
    """Orders over rows whose order day is within five days either side (RANGE frame)."""
    out = day_range_sums(daily, "user_id", "ord_time", "ord_num", {"range_sum": (-5, 5)})
    return out.select(*USER_COLUMNS, "range_sum")


USER_ORDERS_RANGE_FRAME_SQL = """
SELECT user_id, ord_time, dt, ord_num,
       CAST(sum(ord_num) OVER (PARTITION BY user_id ORDER BY ord_time
            RANGE BETWEEN INTERVAL 5 DAY PRECEDING AND INTERVAL 5 DAY FOLLOWING) AS BIGINT)
           AS range_sum
FROM user_daily_orders
"""


def run_user_orders_range_frame(spark: SparkSession, root: str) -> DataFrame:
    return user_orders_range_frame(read_table(spark, root, "user_daily_orders"))


def _rows_sql(name: str, frame: str) -> str:
    return f"""
SELECT user_id, ord_time, dt, ord_num,
       CAST(sum(ord_num) OVER (PARTITION BY user_id ORDER BY ord_time, dt, ord_num NULLS FIRST
            ROWS BETWEEN {frame}) AS BIGINT) AS {name}
FROM user_daily_orders
"""


def user_orders_frames(daily: DataFrame, frames: dict[str, tuple[int | None, int | None]]):
    out = row_frame_sums(daily, ["user_id"], user_row_order(), "ord_num", frames)
    return out.select(*USER_COLUMNS, *frames.keys())


def user_orders_centered_sum(daily: DataFrame) -> DataFrame:
    """Orders over the five rows before, this row and the five rows after."""
    return user_orders_frames(daily, {"centered_sum": (-5, 5)})


USER_ORDERS_CENTERED_SUM_SQL = _rows_sql("centered_sum", "5 PRECEDING AND 5 FOLLOWING")


def run_user_orders_centered_sum(spark: SparkSession, root: str) -> DataFrame:
    return user_orders_centered_sum(read_table(spark, root, "user_daily_orders"))


def user_orders_trailing_sum(daily: DataFrame) -> DataFrame:
    """Orders over this row and the three rows before it."""
    return user_orders_frames(daily, {"trailing_sum": (-3, 0)})


USER_ORDERS_TRAILING_SUM_SQL = _rows_sql("trailing_sum", "3 PRECEDING AND CURRENT ROW")


def run_user_orders_trailing_sum(spark: SparkSession, root: str) -> DataFrame:
    return user_orders_trailing_sum(read_table(spark, root, "user_daily_orders"))


def user_orders_asymmetric_sum(daily: DataFrame) -> DataFrame:
    """Orders from three rows before to one row after."""
    return user_orders_frames(daily, {"asym_sum": (-3, 1)})


USER_ORDERS_ASYMMETRIC_SUM_SQL = _rows_sql("asym_sum", "3 PRECEDING AND 1 FOLLOWING")


def run_user_orders_asymmetric_sum(spark: SparkSession, root: str) -> DataFrame:
    return user_orders_asymmetric_sum(read_table(spark, root, "user_daily_orders"))


def user_orders_to_start_and_end(daily: DataFrame) -> DataFrame:
    """Orders from the user's first row to this row, and from this row to the last."""
    return user_orders_frames(daily, {"to_start": (UNBOUNDED, 0), "to_end": (0, UNBOUNDED)})


USER_ORDERS_TO_START_AND_END_SQL = """
SELECT user_id, ord_time, dt, ord_num,
       CAST(sum(ord_num) OVER (PARTITION BY user_id ORDER BY ord_time, dt, ord_num NULLS FIRST
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS to_start,
       CAST(sum(ord_num) OVER (PARTITION BY user_id ORDER BY ord_time, dt, ord_num NULLS FIRST
            ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS BIGINT) AS to_end
FROM user_daily_orders
"""


def run_user_orders_to_start_and_end(spark: SparkSession, root: str) -> DataFrame:
    return user_orders_to_start_and_end(read_table(spark, root, "user_daily_orders"))
