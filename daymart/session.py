"""Session helpers: where shared intermediate data lives and how settings are changed safely."""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The cluster-shared folder for a job's intermediate data.

    It is ``spark.checkpoint.dir`` when set, else the SparkContext's checkpoint folder, else a
    folder inside ``spark.sql.warehouse.dir`` (the catalog's table storage, shared on a cluster).
    Every intermediate table, checkpoint and sink folder of a job is created below it, so the
    data survives the loss of any executor and is visible from every node.
    """
    root = None
    with contextlib.suppress(Exception):
        root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_daymart"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the SparkContext's checkpoints at the shared root when nothing is configured."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_root(spark)}/checkpoints")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the shared root for one run of one job."""
    return f"{shared_root(spark)}/daymart/{label}-{uuid.uuid4().hex[:12]}"


def fresh_name(label: str) -> str:
    """A unique catalog identifier for tables or databases created by one run."""
    return f"{label}_{uuid.uuid4().hex[:12]}"


@contextlib.contextmanager
def conf_set(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set a session setting for the duration of a block and restore the previous value."""
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def shuffle_partitions(spark: SparkSession) -> int:
    """The configured shuffle width, used as the default number of ranges for split windows."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
