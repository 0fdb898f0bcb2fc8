"""Ingest order files as they arrive into the dt-partitioned order table.

Two streaming queries read the same landing folder with the fixed text layout: good lines go to
the table, malformed lines (with their reason) to quarantine. Both use Spark's file sink, which
records committed files in its own log, and each has its own checkpoint, so a query stopped at
any point and started again processes every file exactly once: no lines lost or written twice.
Readers of the table folder see only committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daymart.sources.delimited import TextFormat, parse_lines
from daymart.sources.loads import ORDER_REQUIRED
from daymart.sources.schemas import ORDER_FACTS


def start_order_ingest(
    spark: SparkSession,
    landing: str,
    table: str,
    quarantine: str,
    checkpoint: str,
    files_per_batch: int = 100,
    available_now: bool = True,
    fmt: TextFormat = TextFormat(),
) -> list[StreamingQuery]:
    """Start the table and quarantine queries; returns them (``awaitTermination`` them when
    ``available_now`` processes what has arrived and stops)."""
    lines = (
        spark.readStream.format("text")
        .option("lineSep", "\n")
        .option("maxFilesPerTrigger", files_per_batch)
        .load(landing)
    )
    parsed = parse_lines(lines, ORDER_FACTS, fmt, ORDER_REQUIRED)
    good = parsed.where(F.col("_reason").isNull()).select(*ORDER_FACTS.names)
    bad = parsed.where(F.col("_reason").isNotNull()).select(
        "value", F.col("_reason").alias("reason")
    )

    def sink(df: DataFrame, path: str, name: str, partition: list[str]):
        w = (
            df.writeStream.format("parquet")
            .option("path", path)
            .option("checkpointLocation", f"{checkpoint}/{name}")
            .outputMode("append")
        )
        if partition:
            w = w.partitionBy(*partition)
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
        return w.start()

    return [sink(good, table, "table", ["dt"]), sink(bad, quarantine, "quarantine", [])]


def read_order_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(ORDER_FACTS).parquet(table).select(*ORDER_FACTS.names)
