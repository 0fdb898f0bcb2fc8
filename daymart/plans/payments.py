"""Payment risk-control reports over ``pay_risk_events``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daymart.functions.scalars import normalized_label
from daymart.sources.warehouse import read_table


def payment_method_daily_summary(events: DataFrame) -> DataFrame:
    """Per day, unified method and result: distinct events and their summed amount.

    Resent events are identical rows with the same ``event_id``; they are dropped first by a
    shuffle on ``event_id`` (close to unique, so no skew) and the sums then run over events.
    """
    unique = events.dropDuplicates(["event_id"])
    return (
        unique.withColumn("method", normalized_label(F.col("method")))
        .groupBy("dt", "method", "result")
        .agg(F.count(F.lit(1)).alias("events"), F.sum("amount").alias("amount_sum"))
    )


PAYMENT_METHOD_DAILY_SUMMARY_SQL = """
WITH e AS (SELECT DISTINCT * FROM pay_risk_events)
SELECT dt, lower(trim(method)) AS method, result, count(DISTINCT event_id) AS events,
       CAST(sum(amount) AS DECIMAL(28,2)) AS amount_sum
FROM e GROUP BY dt, lower(trim(method)), result
"""


def run_payment_method_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    return payment_method_daily_summary(read_table(spark, root, "pay_risk_events"))


def matching_events(
    method: str = "sendevent", min_paytype: int = 31, result: int = 1
) -> Column:
    """Events of exactly ``method`` (no trimming or case folding), pay type above
    ``min_paytype`` and the given result; a null in any of them fails."""
    return (
        (F.col("method") == method)
        & (F.col("paytype") > min_paytype)
        & (F.col("result") == result)
    )


def payment_event_count(
    events: DataFrame,
    day: str = "20231015",
    method: str = "sendevent",
    min_paytype: int = 31,
    result: int = 1,
) -> DataFrame:
    """One row: the day and its number of distinct matching events (0 when none)."""
    picked = events.where((F.col("dt") == day) & matching_events(method, min_paytype, result))
    return picked.agg(F.count_distinct("event_id").alias("events")).select(
        F.lit(day).alias("dt"), "events"
    )


PAYMENT_EVENT_COUNT_SQL = """
SELECT '20231015' AS dt, count(DISTINCT event_id) AS events
FROM pay_risk_events
WHERE dt = '20231015' AND method = 'sendevent' AND paytype > 31 AND result = 1
"""


def run_payment_event_count(spark: SparkSession, root: str) -> DataFrame:
    return payment_event_count(read_table(spark, root, "pay_risk_events"))


def payment_event_filter(events: DataFrame) -> DataFrame:
    """Rows matching equalities and comparisons joined by AND and OR (three-valued logic)."""
    cond = (
        (F.col("dt") == "20231020")
        & F.col("method").isin("verify", "riskcheck")
        & (F.col("paytype") <= 31)
        & (F.col("result") == 0)
    )
    return events.where(cond)


PAYMENT_EVENT_FILTER_SQL = """
SELECT * FROM pay_risk_events
WHERE dt = '20231020' AND (method = 'verify' OR method = 'riskcheck') AND paytype <= 31
  AND result = 0
"""


def run_payment_event_filter(spark: SparkSession, root: str) -> DataFrame:
    return payment_event_filter(read_table(spark, root, "pay_risk_events"))
