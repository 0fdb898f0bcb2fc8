"""Reading warehouse tables.

A warehouse folder holds one Parquet data set per table, named ``<table>.parquet``. Tables are
read with their fixed schema (no inference pass over the files), so Catalyst can push filters
and column pruning straight into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daymart.sources.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one warehouse table with its fixed schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))
