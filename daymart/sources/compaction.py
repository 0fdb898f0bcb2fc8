"""Compacting partitions stored as many small files.

Sizes come from a listing of the files; none is opened for it, and only one row per partition reaches
the driver. Partitions whose average file is below the trigger are rewritten into as many files as
their bytes ask for, each by a task of its own. Other partitions are copied file by file, without a
shuffle. The output goes to a new location; the source is only read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daymart.session import conf_set

TARGET_FILE_BYTES = 256 * 1024 * 1024
TRIGGER_AVG_BYTES = 16 * 1024 * 1024
LISTING = "path string, modificationTime timestamp, length bigint, content binary"


def partition_file_stats(
    spark: SparkSession, path: str, schema: T.StructType, partition_by: Sequence[str]
) -> DataFrame:
    """Per partition: its number of files, and their total, average and largest bytes."""
    keys = [f"{name} {schema[name].dataType.simpleString()}" for name in partition_by]
    files = spark.read.format("binaryFile").schema(", ".join([LISTING, *keys])).load(path)
    return files.groupBy(*partition_by).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("length").alias("bytes"),
        F.avg("length").alias("avg_bytes"),
        F.max("length").alias("largest"),
    )


def compact(
    spark: SparkSession,
    source: str,
    target: str,
    schema: T.StructType,
    partition_by: Sequence[str] = ("dt",),
    target_bytes: int = TARGET_FILE_BYTES,
    trigger_avg_bytes: int = TRIGGER_AVG_BYTES,
) -> DataFrame:
    """Write a compacted copy of the partitioned Parquet table at ``source`` to ``target``;
    returns the per-partition statistics that decided it (with a ``rewritten`` flag)."""
    stats = partition_file_stats(spark, source, schema, partition_by).withColumn(
        "rewritten", F.col("avg_bytes") < trigger_avg_bytes
    )
    plan = stats.collect()
    places, total = [], 0
    for row in plan:
        if row["rewritten"]:
            files = max(1, round(row["bytes"] / target_bytes))
            places.append((*(row[name] for name in partition_by), total, files))
            total += files
    rows = spark.read.schema(schema).parquet(source)
    small_keys = [F.struct(*map(F.lit, place[:-2])) for place in places]
    in_small = F.struct(*partition_by).isin(*small_keys) if small_keys else F.lit(False)

    counts = [T.StructField(name, T.IntegerType()) for name in ("_first", "_files")]
    kinds = T.StructType([*(schema[name] for name in partition_by), *counts])
    numbered = spark.createDataFrame(places, kinds)
    same = [rows[name].eqNullSafe(numbered[name]) for name in partition_by]
    file = F.col("_first") + F.pmod(F.xxhash64(*(rows[name] for name in schema.names)), F.col("_files"))
    merged = rows.where(in_small).join(F.broadcast(numbered), same).repartitionById(max(1, total), file.cast("int"))
    merged.select(*(rows[name] for name in schema.names)).write.mode("overwrite").partitionBy(
        *partition_by
    ).parquet(target)

    largest = max((row["largest"] for row in plan if not row["rewritten"]), default=0)
    if largest:
        # With these two settings a task reads exactly one whole file.
        with conf_set(spark, "spark.sql.files.maxPartitionBytes", f"{largest}b"), \
             conf_set(spark, "spark.sql.files.openCostInBytes", f"{largest}b"):
            rows.where(~in_small).write.mode("append").partitionBy(*partition_by).parquet(target)
    return spark.createDataFrame(plan, stats.schema)
