"""Catalog tables whose partitions are replaced by pointing the catalog to new folders.

Overwriting a partition in place leaves it half written if the job stops. Here the new rows are
written to a folder of their own first, and only then does the catalog take the partition from
there: one metadata change per partition. Readers see a partition's old rows or its new ones, never
a mixture, and running a stopped job again completes it. Replaced folders stay where they are, for
queries that still read them; remove them by the storage's own retention rules.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from daymart.session import fresh_dir, fresh_name


def create_versioned(
    spark: SparkSession, table: str, schema: T.StructType, by: str = "dt",
    cluster_by: Sequence[str] = (), buckets: int = 0,
) -> None:
    """Create an empty table partitioned by ``by``, unless it exists. With ``buckets``, the rows of a
    partition are dealt out to that many buckets by ``cluster_by``, so that joins on these columns need
    no shuffle of the table."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    clustered = f"CLUSTERED BY ({', '.join(cluster_by)}) INTO {buckets} BUCKETS" if buckets else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet PARTITIONED BY (`{by}`) {clustered} "
        f"LOCATION '{fresh_dir(spark, 'versioned')}'"
    )


def partition_keys(spark: SparkSession, table: str) -> set[str]:
    """The partition values that the table holds."""
    return {row[0].split("=", 1)[1] for row in spark.sql(f"SHOW PARTITIONS {table}").collect()}


def stage_partitions(
    df: DataFrame, by: str = "dt", cluster_by: Sequence[str] = (), buckets: int = 0
) -> tuple[str, set[str]]:
    """Write ``df`` to a new folder, one subfolder for each value of ``by``; returns the folder and the
    values found. The table that the rows are meant for is not touched. Rows for ``buckets`` must already be
    partitioned by ``cluster_by`` into that many tasks, so that every task writes one bucket."""
    spark, path, name = df.sparkSession, fresh_dir(df.sparkSession, "staged"), fresh_name("staged")
    if buckets:
        writer = df.write.bucketBy(buckets, *cluster_by).sortBy(*cluster_by)
    else:
        writer = df.hint("rebalance", by).write
    writer.partitionBy(by).option("path", path).format("parquet").saveAsTable(name)
    keys = partition_keys(spark, name)
    spark.sql(f"DROP TABLE {name}")  # the folder stays, as its path was given
    return path, keys


def publish_partitions(
    spark: SparkSession, table: str, path: str, keys: Iterable[str], emptied: Iterable[str] = (), by: str = "dt"
) -> None:
    """Let ``table`` take the partitions ``keys`` from the staged folder ``path``, new ones first and the
    others in ascending order, and drop the partitions ``emptied``."""
    there = partition_keys(spark, table)
    place = lambda key: f"PARTITION (`{by}`='{key}')"
    location = lambda key: f"LOCATION '{path}/{by}={key}'"
    if added := sorted(set(keys) - there):
        spark.sql(f"ALTER TABLE {table} ADD {' '.join(f'{place(key)} {location(key)}' for key in added)}")
    for key in sorted(there & set(keys)):
        spark.sql(f"ALTER TABLE {table} {place(key)} SET {location(key)}")
    for key in sorted(there & set(emptied)):
        spark.sql(f"ALTER TABLE {table} DROP {place(key)}")
    spark.catalog.refreshTable(table)


def replace_partitions(
    df: DataFrame, table: str, rebuilt: Iterable[str], by: str = "dt",
    cluster_by: Sequence[str] = (), buckets: int = 0,
) -> None:
    """Replace the partitions ``rebuilt`` of ``table`` by the rows of ``df``; those without rows end up
    empty, and all others stay as they are. ``df`` must hold rows of rebuilt partitions only, and may read
    ``table`` itself."""
    path, found = stage_partitions(df, by, cluster_by, buckets)
    publish_partitions(df.sparkSession, table, path, found, set(rebuilt) - found, by)
