"""Order files written with a chosen row layout: a total order, sorted partitions, rows of a
merchant kept together. Each job writes the files under a new folder and reads them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daymart.plans.ordering import ORDER_COLUMNS, by_price_desc
from daymart.session import fresh_dir, shuffle_partitions
from daymart.sources.layout import cluster_by, distribute_by, distribute_sort_by, sort_within
from daymart.sources.layout import write_layout
from daymart.sources.schemas import ORDER_FACTS
from daymart.sources.warehouse import read_table

def write_globally_sorted(order_facts: DataFrame, path: str) -> None:
    """Write all rows by price from highest: each file continues where the one before it ends."""
    by_price = by_price_desc()
    n = shuffle_partitions(order_facts.sparkSession)
    write_layout(order_facts.repartitionByRange(n, *by_price).sortWithinPartitions(*by_price), path)


def read_positioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Files that were written in a total order, with ``pos``, each row's place in it (from 1).

    A row's place in its file is known when it is read, so only the files' sizes need to be added up:
    one number for each file, counted without reading any column.
    """
    rows = spark.read.schema(schema).parquet(path).select(
        "*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row")
    )
    # Spark fills file numbers up to five digits; longer names have higher numbers.
    order = Window.orderBy(F.length("_file"), "_file").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("_file").agg(F.count("*").alias("_rows"))
    starts = sizes.select("_file", F.coalesce(F.sum("_rows").over(order), F.lit(0)).alias("_before"))
    pos = (F.col("_before") + F.col("_row") + 1).alias("pos")
    return rows.join(F.broadcast(starts), "_file").select(pos, *schema.names)


def run_orders_global_sort(spark: SparkSession, root: str) -> DataFrame:
    path = fresh_dir(spark, "orders-by-price")
    write_globally_sorted(read_table(spark, root, "order_facts"), path)
    return read_positioned(spark, path, ORDER_FACTS)


ORDERS_GLOBAL_SORT_SQL = """
SELECT row_number() OVER (ORDER BY original_price DESC NULLS LAST, order_id, dt, order_status)
           AS pos, *
FROM order_facts
"""


def _write_and_read(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    path = fresh_dir(spark, label)
    write_layout(df, path)
    return spark.read.schema(ORDER_FACTS).parquet(path).select(*ORDER_COLUMNS)


def run_orders_sorted_within_partitions(spark: SparkSession, root: str) -> DataFrame:
    orders = read_table(spark, root, "order_facts")
    return _write_and_read(spark, sort_within(orders, ["submitted_at"]), "orders-sort-by")


def run_orders_distributed_by_merchant(spark: SparkSession, root: str) -> DataFrame:
    orders = read_table(spark, root, "order_facts")
    return distribute_by(orders, ["poi_id"])


def run_orders_distributed_sorted(spark: SparkSession, root: str) -> DataFrame:
    orders = read_table(spark, root, "order_facts")
    return distribute_sort_by(orders, ["poi_id"], ["submitted_at"])


def run_orders_clustered(spark: SparkSession, root: str) -> DataFrame:
    orders = read_table(spark, root, "order_facts")
    return cluster_by(orders, ["poi_id"])


ORDERS_SORTED_WITHIN_PARTITIONS_SQL = "SELECT * FROM order_facts"
ORDERS_DISTRIBUTED_BY_MERCHANT_SQL = ORDERS_SORTED_WITHIN_PARTITIONS_SQL
ORDERS_DISTRIBUTED_SORTED_SQL = ORDERS_SORTED_WITHIN_PARTITIONS_SQL
ORDERS_CLUSTERED_SQL = ORDERS_SORTED_WITHIN_PARTITIONS_SQL


def file_layout(spark: SparkSession, path: str, schema: str = None) -> DataFrame:
    """Rows of a written folder with the file they are in (for checking a layout)."""
    reader = spark.read.schema(schema or ORDER_FACTS).parquet(path)
    return reader.select("*", F.col("_metadata.file_path").alias("file_path"))
