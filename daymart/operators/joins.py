"""Join strategies.

* ``join_small``   - broadcast the small side only after measuring its rows and bytes, else a
  shuffle join.
* ``join_sorted``  - sort-merge join: both sides are shuffled by key and streamed in key order,
  so neither side has to fit in task memory.
* ``skew_join``    - salts the keys that alone would overfill a task: their rows on the large
  side are spread over several salt values and the matching rows of the other side are copied
  to each salt. The result equals the plain inner join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daymart.session import shuffle_partitions

BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024


def measured_size(df: DataFrame) -> tuple[int, int]:
    """Rows of ``df`` and an upper estimate of its bytes, from one pass: text and binary
    columns by their encoded length, nested columns by their JSON length, other columns at a
    fixed 16 bytes, plus 16 bytes of overhead per row."""
    widths = [F.lit(16)]
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            widths.append(F.coalesce(F.octet_length(c), F.lit(0)))
        elif isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            widths.append(F.coalesce(F.octet_length(F.to_json(c)), F.lit(0)))
        else:
            widths.append(F.lit(16))
    row_bytes = widths[0]
    for w in widths[1:]:
        row_bytes = row_bytes + w
    got = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(row_bytes.cast("long")), F.lit(0))).first()
    return int(got[0]), int(got[1])


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    max_rows: int = BROADCAST_ROW_LIMIT,
    max_bytes: int = BROADCAST_BYTE_LIMIT,
) -> DataFrame:
    """Join ``big`` to ``small``, copying ``small`` to every task when it has at most
    ``max_rows`` rows and about ``max_bytes`` bytes (measured, not taken from file sizes);
    beyond either bound the join falls back to a shuffle join."""
    rows, size = measured_size(small)
    if rows <= max_rows and size <= max_bytes:
        return big.join(F.broadcast(small), list(on), how)
    return big.join(small, list(on), how)


def join_sorted(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"):
    """Sort-merge join of two large inputs."""
    return left.join(right.hint("merge"), list(on), how)


def hot_keys(
    df: DataFrame, keys: Sequence[str], rows_per_task: int | None = None
) -> DataFrame:
    """Keys of ``df`` holding more than ``rows_per_task`` rows, with the number of salts each
    needs (``_salts``), as a small materialised DataFrame.

    Without ``rows_per_task`` the budget is the average rows per shuffle partition, so at most
    that many keys can qualify: the list brought to the driver is bounded by the shuffle width.
    The rows per key are counted with a map-side combine; when even the largest key is within
    the budget (the usual case) that one pass is all, else a second pass lists the hot keys.
    """
    spark = df.sparkSession
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    total, largest = counts.agg(F.sum("_rows"), F.max("_rows")).first()
    if rows_per_task is None:
        width = max(1, shuffle_partitions(spark))
        rows_per_task = max(1, math.ceil((total or 0) / width))
    hot = counts.where(F.col("_rows") > rows_per_task).select(
        *keys, F.ceil(F.col("_rows") / F.lit(rows_per_task)).cast("int").alias("_salts")
    )
    if largest is None or largest <= rows_per_task:
        return spark.createDataFrame([], hot.schema)
    return spark.createDataFrame(hot.collect(), hot.schema)


def _row_salt(df: DataFrame, salts: Column) -> Column:
    # Deterministic per-row value, so a recomputed task puts every row on the same salt again.
    return F.when(salts > 1, F.pmod(F.xxhash64(*df.columns), salts)).otherwise(F.lit(0))


def skew_join(
    big: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    rows_per_task: int | None = None,
    extra_condition=None,
) -> DataFrame:
    """Inner equi-join of ``big`` and ``other`` on ``on`` that splits hot keys of ``big``.

    Keys of ``big`` over the per-task row budget get several salt values: their rows are spread
    over the salts by a hash of the row, and the matching rows of ``other`` are copied to every
    salt. Without hot keys this is the plain join. ``extra_condition`` may add a non-equality
    condition (for example an ordering between the two sides of a self-join); columns are
    referred to through the aliases ``l`` and ``r``.
    """
    hot = hot_keys(big, on, rows_per_task)
    cond = [F.col(f"l.{k}") == F.col(f"r.{k}") for k in on]
    if extra_condition is not None:
        cond.append(extra_condition)
    if hot.isEmpty():
        return big.alias("l").join(other.alias("r"), cond, "inner")
    hot = F.broadcast(hot)
    left = big.join(hot, list(on), "left")
    left = left.withColumn("_salt", _row_salt(big, F.col("_salts"))).drop("_salts")
    right = other.join(hot, list(on), "left")
    right = right.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1))
    ).drop("_salts")
    cond.append(F.col("l._salt") == F.col("r._salt"))
    return left.alias("l").join(right.alias("r"), cond, "inner")
