"""Running distinct counts per key from a stream that may replay, reorder and resend rows.

Spark's state store remembers every counted (key, id) pair, spread over the executors and saved with
the query's checkpoint. A micro-batch therefore yields only ids that no batch before it had, and adds
their number per key to a table of counts; it reads nothing of what came before. A replayed batch
replaces its own counts. Reading sums the batches' counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daymart.session import conf_set
from daymart.sources.partitioned import is_missing

#: Keeps the ids on the executors' disks, so that their number is not bound by memory.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_distinct_counts(
    stream: DataFrame,
    keep: Column,
    keys: Sequence[str],
    distinct_col: str,
    count_name: str,
    counts_dir: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep per-``keys`` counts of distinct ``distinct_col`` over rows matching ``keep``.

    Rows may come at any time, so no id is ever forgotten: the state grows with the distinct ids.
    """
    new_ids = stream.where(keep).select(*keys, distinct_col).dropDuplicates()

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(*keys).agg(F.count(distinct_col).alias(count_name))
        counts.write.mode("overwrite").parquet(f"{counts_dir}/batch={batch_id}")

    writer = new_ids.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with conf_set(stream.sparkSession, "spark.sql.streaming.stateStore.providerClass", STATE_STORE):
        return writer.start()


def read_counts(spark: SparkSession, counts_dir: str, schema: str, count_name: str) -> DataFrame:
    """The counts so far, in the columns of ``schema``; no rows if nothing has matched yet."""
    try:
        batches = spark.read.schema(schema).parquet(counts_dir).drop("batch")
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return spark.createDataFrame([], schema)
    keys = [name for name in batches.columns if name != count_name]
    return batches.groupBy(*keys).agg(F.sum(count_name).alias(count_name))
