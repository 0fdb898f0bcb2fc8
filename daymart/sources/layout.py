"""Writing rows with a chosen distribution and order (DISTRIBUTE BY / SORT BY / CLUSTER BY).

The shuffle decides which rows share a task; each task writes its own files, so the layout
inside the data is the layout of the files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame


def sort_within(df: DataFrame, by: Sequence[str | Column]) -> DataFrame:
    """SORT BY: order rows inside each partition only; no shuffle."""
    return df.sortWithinPartitions(*by)


def distribute_by(df: DataFrame, by: Sequence[str], partitions: int | None = None) -> DataFrame:
    """DISTRIBUTE BY: hash-partition so equal keys share a partition, in no order."""
    return df.repartition(partitions, *by) if partitions else df.repartition(*by)


def distribute_sort_by(
    df: DataFrame, by: Sequence[str], sort: Sequence[str | Column], partitions: int | None = None
) -> DataFrame:
    """DISTRIBUTE BY a SORT BY b."""
    return sort_within(distribute_by(df, by, partitions), sort)


def cluster_by(df: DataFrame, by: Sequence[str], partitions: int | None = None) -> DataFrame:
    """CLUSTER BY: distribute and sort by the same keys."""
    return distribute_sort_by(df, by, by, partitions)


def write_layout(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write each partition as its own file(s), keeping the rows' order within the partition."""
    df.write.mode("overwrite").format(fmt).save(path)
