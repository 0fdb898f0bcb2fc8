"""Several sinks fed from one read of the source.

Spark would scan the source once per sink if each were written from the source separately, so
the shared work - the filter and one aggregation covering every sink - runs once and is staged
in the shared folder; each sink is then overwritten from that staged copy. Every sink write is
an overwrite, so a failed run can simply be run again.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daymart.session import fresh_dir


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once under the shared root and return the staged copy."""
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def distinct_values_sinks(
    df: DataFrame, keys: Sequence[str], label: str = "distinct-sinks"
) -> dict[str, DataFrame]:
    """Distinct values of each of ``keys`` from one pass: a GROUPING SETS aggregate tagged with
    ``grouping_id`` (so a real null value is not mistaken for a grouped-out column), staged once
    and split per key."""
    sets = [[F.col(k)] for k in keys]
    grouped = df.groupingSets(sets, *keys).agg(F.grouping_id().alias("_gid"))
    staged = stage(grouped, label)
    n = len(keys)
    out = {}
    for i, k in enumerate(keys):
        gid = sum(1 << (n - 1 - j) for j in range(n) if j != i)
        out[k] = staged.where(F.col("_gid") == gid).select(k)
    return out


def banded_sinks(
    df: DataFrame,
    group: str,
    band: Column,
    metrics: Mapping[str, Column],
    label: str = "band-sinks",
) -> DataFrame:
    """One aggregation per (group, band) computing every band's metric; staged once. Returns
    the staged rows with columns group, ``_band`` and one column per metric."""
    tagged = df.withColumn("_band", band).where(F.col("_band").isNotNull())
    grouped = tagged.groupBy(group, "_band").agg(
        *[m.alias(name) for name, m in metrics.items()]
    )
    return stage(grouped, label)


def overwrite_table(df: DataFrame, table: str, location: str) -> None:
    """Overwrite a catalog table (created on first use) stored at ``location``."""
    df.write.mode("overwrite").format("parquet").option("path", location).saveAsTable(table)


def overwrite_folder(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Overwrite a folder. A ``file:`` path must be a mount every executor shares."""
    df.write.mode("overwrite").format(fmt).save(path)


def read_folder(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).schema(schema).load(path)
