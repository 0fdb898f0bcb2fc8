"""The latest state of every order, kept up to date day by day.

The state is a catalog table partitioned by ``first_dt``, the day an order was first seen, and dealt
out to buckets by ``order_id``. A day's rows are shuffled to these buckets and merged there, so the
state itself, which grows with the whole history, is never shuffled. Only partitions that hold or
receive one of the day's orders are written again, and each is replaced in one step: a merge that
stops halfway loses no order, and running it again completes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daymart.session import fresh_name
from daymart.sources.schemas import ORDER_FACTS
from daymart.sources.versioned import create_versioned, publish_partitions, stage_partitions
from daymart.sources.warehouse import read_table

STATE_COLUMNS = [
    "order_id", "poi_id", "user_id", "city_id", "original_price", "actual_pay",
    "order_status", "submitted_at",
]
STATE_SCHEMA = T.StructType(
    [ORDER_FACTS[name] for name in STATE_COLUMNS]
    + [T.StructField("last_dt", T.StringType()), T.StructField("first_dt", T.StringType())]
)
#: The least number of buckets. One task merges a bucket, so a new table gets more of them if its first
#: orders would put more than ``BUCKET_ROWS`` rows in each. A table keeps its number for life.
STATE_BUCKETS = 8
BUCKET_ROWS = 1_000_000
_FINAL = ("delivered", "cancelled")


def _pick_latest(candidates: DataFrame) -> DataFrame:
    """Per order: the row with the greatest ``last_dt``, a final status before others, then the
    smallest status; ``first_dt`` is the smallest day seen."""
    status = F.col("order_status")
    final = F.lower(F.trim(status)).isin(*_FINAL)
    rank_key = F.struct(-F.col("last_dt").cast("int"), ~final, status)
    chosen = F.struct(*STATE_COLUMNS[1:], "last_dt")
    picked = candidates.groupBy("order_id").agg(
        F.min_by(chosen, rank_key).alias("_row"), F.min("first_dt").alias("first_dt")
    )
    return picked.select("order_id", "_row.*", "first_dt")


def _in_buckets(rows: DataFrame, buckets: int) -> DataFrame:
    days = [F.col("dt").alias("last_dt"), F.col("dt").alias("first_dt")]
    return rows.select(*STATE_COLUMNS, *days).repartition(buckets, "order_id")


def touched_days(state: DataFrame, incoming: DataFrame, buckets: int = STATE_BUCKETS) -> DataFrame:
    """``first_dt`` of every partition that holds one of the incoming orders, or will."""
    arriving = _in_buckets(incoming, buckets).groupBy("order_id").agg(F.min("first_dt").alias("first_dt"))
    held = state.select("order_id", "first_dt").join(arriving.select("order_id").hint("merge"), "order_id", "left_semi")
    return held.select("first_dt").unionByName(arriving.select("first_dt")).distinct()


def merged_orders(state: DataFrame, incoming: DataFrame, buckets: int = STATE_BUCKETS) -> DataFrame:
    """State rows and incoming order rows as one row per order."""
    return _pick_latest(state.unionByName(_in_buckets(incoming, buckets)))


def bucket_count(spark: SparkSession, table: str, incoming: DataFrame) -> int:
    """The number of buckets that ``table`` has, or should have if ``incoming`` are its first orders."""
    if spark.catalog.tableExists(table):
        return int(spark.sql(f"DESCRIBE EXTENDED {table}").where("col_name = 'Num Buckets'").first().data_type)
    return max(STATE_BUCKETS, -(-incoming.count() // BUCKET_ROWS))


def stage_merge(
    spark: SparkSession, table: str, incoming: DataFrame, buckets: int | None = None
) -> tuple[str, list[str], set[str]]:
    """Write the partitions that ``incoming`` changes to a new folder, which is returned with the days
    found in it and those that lose all their rows. The table stays as it is."""
    buckets = buckets or bucket_count(spark, table, incoming)
    create_versioned(spark, table, STATE_SCHEMA, "first_dt", ["order_id"], buckets)
    state = spark.table(table)
    days = [row[0] for row in touched_days(state, incoming, buckets).collect()]
    merged = merged_orders(state.where(F.col("first_dt").isin(*days)), incoming, buckets)
    path, found = stage_partitions(merged, "first_dt", ["order_id"], buckets)
    return path, sorted(found), set(days) - found


def merge_into_state(
    spark: SparkSession, table: str, incoming: DataFrame, buckets: int | None = None
) -> None:
    """Upsert order rows (of one or more days) into the state table ``table``, made if missing.

    ``buckets`` is the table's number of buckets. Without it, an existing table is asked for it, and a new
    one gets as many as its rows need.

    Merging the same rows again changes nothing. An order can move to an earlier day when days
    arrive out of order; earlier days are published first, so such an order is there twice for a
    moment, never missing, and the next merge that meets it keeps one row.
    """
    path, found, emptied = stage_merge(spark, table, incoming, buckets)
    publish_partitions(spark, table, path, found, emptied, "first_dt")


def read_order_state(spark: SparkSession, table: str) -> DataFrame:
    """The clean latest-state view: status trimmed and lower-cased."""
    status = F.lower(F.trim("order_status")).alias("order_status")
    return spark.table(table).select(*STATE_COLUMNS[:-2], status, "submitted_at", "first_dt", "last_dt")


def run_order_latest_state(spark: SparkSession, root: str) -> DataFrame:
    """Merge the days before the last one in one go, which equals merging them one by one, then the last."""
    order_facts = read_table(spark, root, "order_facts")
    last, table = order_facts.agg(F.max("dt")).first()[0], fresh_name("order_state")
    for day in (F.col("dt") < last, F.col("dt") == last):
        merge_into_state(spark, table, order_facts.where(day))
    return read_order_state(spark, table)


def run_order_state_day_merge(spark: SparkSession, root: str, day: str = "20231115") -> DataFrame:
    """Daily upkeep: the state is built from the days before ``day``, then only ``day`` is
    merged into it. The result is the latest state as of ``day``."""
    order_facts = read_table(spark, root, "order_facts")
    table = fresh_name("order_state")
    merge_into_state(spark, table, order_facts.where(F.col("dt") < day))
    merge_into_state(spark, table, order_facts.where(F.col("dt") == day))
    return read_order_state(spark, table)


ORDER_LATEST_STATE_SQL = """
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY dt DESC, (lower(trim(order_status)) IN ('delivered', 'cancelled')) DESC,
                 order_status) AS rn,
        min(dt) OVER (PARTITION BY order_id) AS first_dt
    FROM order_facts
)
SELECT order_id, poi_id, user_id, city_id, original_price, actual_pay,
       lower(trim(order_status)) AS order_status, submitted_at, first_dt, dt AS last_dt
FROM ranked WHERE rn = 1
"""

ORDER_STATE_DAY_MERGE_SQL = ORDER_LATEST_STATE_SQL.replace(
    "FROM order_facts\n", "FROM order_facts WHERE dt <= '20231115'\n"
)
