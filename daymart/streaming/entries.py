"""Streaming counts of organic listed entries and of matching payment events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from daymart.plans.entries import is_organic
from daymart.plans.payments import matching_events
from daymart.sources.schemas import ENTRY_EVENTS, PAY_RISK_EVENTS
from daymart.streaming.distinct_counts import read_counts, start_distinct_counts


def read_log_stream(spark: SparkSession, path: str, schema, files_per_batch: int = 1000) -> DataFrame:
    """A Parquet log folder read as a stream with its fixed schema."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def start_organic_entry_counts(
    spark: SparkSession, log: str, work: str, available_now: bool = True
) -> StreamingQuery:
    """Per (dt, poi_id): distinct organic entry events (rules of ``organic_entry_counts``,
    without the period)."""
    return start_distinct_counts(
        read_log_stream(spark, log, ENTRY_EVENTS),
        is_organic(),
        ["dt", "poi_id"],
        "log_id",
        "entries",
        f"{work}/counts",
        f"{work}/checkpoint",
        available_now=available_now,
    )


def read_organic_entry_counts(spark: SparkSession, work: str) -> DataFrame:
    return read_counts(spark, f"{work}/counts", "dt string, poi_id bigint, entries bigint", "entries")


def start_payment_event_counts(
    spark: SparkSession, log: str, work: str, available_now: bool = True
) -> StreamingQuery:
    """Per dt: distinct events of exactly 'sendevent' with pay type above 31 and result 1."""
    return start_distinct_counts(
        read_log_stream(spark, log, PAY_RISK_EVENTS),
        matching_events(),
        ["dt"],
        "event_id",
        "events",
        f"{work}/counts",
        f"{work}/checkpoint",
        available_now=available_now,
    )


def read_payment_event_counts(spark: SparkSession, work: str) -> DataFrame:
    return read_counts(spark, f"{work}/counts", "dt string, events bigint", "events")
