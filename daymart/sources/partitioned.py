"""Writing day-partitioned Parquet tables with well-sized files.

Rows are brought together per partition value with Spark's ``rebalance`` hint before the
write: AQE then cuts a large partition value (a busy day) into several tasks of the advisory
size and merges small ones, so each task writes a few full files instead of every task writing
a small file for every day. Overwrites are dynamic: only partition values present in the data
are replaced, and those that a job says it has rebuilt are emptied if the data has no row for them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

DYNAMIC = {"partitionOverwriteMode": "dynamic"}


def write_partitioned(
    df: DataFrame,
    path: str,
    by: Sequence[str] = ("dt",),
    mode: str = "overwrite",
    rebuilt: Sequence[str] = (),
) -> None:
    """Write ``df`` partitioned by ``by``. ``overwrite`` replaces only the partitions present in
    ``df``; ``append`` adds files; ``replace_all`` replaces the whole table. ``rebuilt`` lists the values of
    the first ``by`` column that ``df`` was built for; one without rows loses its old rows."""
    spark = df.sparkSession
    before = {key: _files(spark, f"{path}/{by[0]}={key}") for key in rebuilt}
    writer = df.hint("rebalance", *by).write.partitionBy(*by)
    if mode == "overwrite":
        writer = writer.mode("overwrite").options(**DYNAMIC)
    elif mode == "replace_all":
        writer = writer.mode("overwrite")
    else:
        writer = writer.mode(mode)
    writer.parquet(path)
    for key, files in before.items():
        partition = f"{path}/{by[0]}={key}"
        if files and files == _files(spark, partition):
            nothing = spark.createDataFrame([], df.drop(*by).schema)
            nothing.write.mode("overwrite").parquet(partition)


def is_missing(error: AnalysisException) -> bool:
    """Whether Spark failed because a path is not there (yet)."""
    return error.getCondition() == "PATH_NOT_FOUND"


def _files(spark: SparkSession, partition: str) -> set[str]:
    try:
        return set(spark.read.format("binaryFile").load(partition).inputFiles())
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return set()
