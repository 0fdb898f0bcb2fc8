"""App entry-log reports over ``entry_events``: organic entry counts and JSON fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daymart.functions.json_paths import json_object_text, json_scalar, json_text
from daymart.functions.scalars import to_bigint_or_null
from daymart.session import fresh_dir
from daymart.sources.partitioned import write_partitioned
from daymart.sources.schemas import ENTRY_EVENTS
from daymart.sources.warehouse import read_table

LISTING_CODES = ("b_Tq7Lwx", "b_Zr2Pna")


def attribute_text(detail: Column) -> Column:
    """Text of ``$.attribute``; when the attribute is a JSON string this is its content."""
    return json_text(detail, "$.attribute")


def is_organic(codes: Sequence[str] = LISTING_CODES) -> Column:
    """Listed entry (exact code), attribute is an object, no ad tag (missing, null or exactly
    ''), and the attribute's merchant id, string or number, equals the row's merchant."""
    attr = json_object_text(attribute_text(F.col("entry_detail")))
    ad = json_text(attr, "$.ad")
    json_poi = to_bigint_or_null(json_text(attr, "$.poi_id"))
    return (
        F.col("entry_event_id").isin(*codes)
        & attr.isNotNull()
        & (ad.isNull() | (ad == ""))
        & (json_poi == F.col("poi_id"))
    )


def organic_entry_counts(
    entries: DataFrame,
    begin: str = "20231101",
    end: str = "20231107",
    codes: Sequence[str] = LISTING_CODES,
) -> DataFrame:
    """Per day and merchant in [begin, end]: distinct organic entry events."""
    kept = entries.where(F.col("dt").between(begin, end) & is_organic(codes))
    return kept.groupBy("dt", "poi_id").agg(F.count_distinct("log_id").alias("entries")).select(
        F.lit(f"{begin}~{end}").alias("dt_time"), "dt", "poi_id", "entries"
    )


# The attribute is parsed again when it is a JSON string; DuckDB's ->> gives the same text.
ORGANIC_ENTRY_COUNTS_SQL = """
WITH a AS (
    SELECT log_id, dt, poi_id, entry_event_id,
           CASE WHEN json_valid(entry_detail) THEN entry_detail ->> '$.attribute' END AS attr
    FROM entry_events
), b AS (
    SELECT *, CASE WHEN json_valid(attr) AND json_type(attr) = 'OBJECT' THEN attr END AS obj
    FROM a
)
SELECT '20231101~20231107' AS dt_time, dt, poi_id, count(DISTINCT log_id) AS entries
FROM b
WHERE dt BETWEEN '20231101' AND '20231107'
  AND entry_event_id IN ('b_Tq7Lwx', 'b_Zr2Pna')
  AND obj IS NOT NULL
  AND ((obj ->> '$.ad') IS NULL OR (obj ->> '$.ad') = '')
  AND TRY_CAST(trim(obj ->> '$.poi_id') AS BIGINT) = poi_id
GROUP BY dt, poi_id
"""


def run_organic_entry_counts(spark: SparkSession, root: str) -> DataFrame:
    return organic_entry_counts(read_table(spark, root, "entry_events"))


def organic_entry_period_totals(
    entries: DataFrame,
    begin: str = "20231101",
    end: str = "20231107",
    codes: Sequence[str] = LISTING_CODES,
) -> DataFrame:
    """Per merchant: the organic entry counts of the days in [begin, end] summed over the
    period, labelled with the period. Built on the per-day counts, so a log event counted on
    two days counts twice, as it does in the daily report."""
    daily = organic_entry_counts(entries, begin, end, codes)
    return daily.groupBy("dt_time", "poi_id").agg(
        F.sum("entries").alias("entries"), F.count(F.lit(1)).alias("days")
    )


ORGANIC_ENTRY_PERIOD_TOTALS_SQL = f"""
WITH daily AS ({ORGANIC_ENTRY_COUNTS_SQL})
SELECT dt_time, poi_id, sum(entries) AS entries, count(*) AS days
FROM daily GROUP BY dt_time, poi_id
"""


def run_organic_entry_period_totals(spark: SparkSession, root: str) -> DataFrame:
    return organic_entry_period_totals(read_table(spark, root, "entry_events"))


def entry_detail_null_or_empty(entries: DataFrame) -> DataFrame:
    """Per day: rows, null details, empty details ('' is not null), blank details and non-null."""
    d = F.col("entry_detail")
    return entries.groupBy("dt").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(d.isNull(), 1)).alias("null_details"),
        F.count(F.when(F.length(d) == 0, 1)).alias("empty_details"),
        F.count(F.when((F.length(d) > 0) & (F.trim(d) == ""), 1)).alias("blank_details"),
        F.count(d).alias("non_null_details"),
    )


ENTRY_DETAIL_NULL_OR_EMPTY_SQL = """
SELECT dt, count(*) AS rows,
       count(*) FILTER (WHERE entry_detail IS NULL) AS null_details,
       count(*) FILTER (WHERE length(entry_detail) = 0) AS empty_details,
       count(*) FILTER (WHERE length(entry_detail) > 0 AND trim(entry_detail, ' ') = '')
           AS blank_details,
       count(entry_detail) AS non_null_details
FROM entry_events GROUP BY dt
"""


def run_entry_detail_null_or_empty(spark: SparkSession, root: str) -> DataFrame:
    return entry_detail_null_or_empty(read_table(spark, root, "entry_events"))


def entry_poi_id_cast(entries: DataFrame) -> DataFrame:
    """Per log row: the attribute's merchant id cast to bigint (bad text gives null) and whether
    it equals the row's merchant."""
    json_poi = to_bigint_or_null(json_text(attribute_text(F.col("entry_detail")), "$.poi_id"))
    # Copies go after the extraction, so that no JSON document is shuffled.
    found = entries.select("log_id", "poi_id", json_poi.alias("json_poi_id")).distinct()
    return found.withColumn("matches", F.col("json_poi_id") == F.col("poi_id"))


ENTRY_POI_ID_CAST_SQL = """
WITH a AS (
    SELECT DISTINCT log_id, poi_id,
           CASE WHEN json_valid(entry_detail) THEN entry_detail ->> '$.attribute' END AS attr
    FROM entry_events
), b AS (
    SELECT log_id, poi_id,
           TRY_CAST(trim(CASE WHEN json_valid(attr) THEN attr ->> '$.poi_id' END) AS BIGINT) AS j
    FROM a
)
SELECT log_id, poi_id, j AS json_poi_id, j = poi_id AS matches FROM b
"""


def run_entry_poi_id_cast(spark: SparkSession, root: str) -> DataFrame:
    return entry_poi_id_cast(read_table(spark, root, "entry_events"))


def entry_nested_json(entries: DataFrame) -> DataFrame:
    """Attribute text, then its ad tag and merchant id read from that extracted value."""
    attr = attribute_text(F.col("entry_detail"))
    ad = json_text(attr, "$.ad")
    return entries.dropDuplicates(["log_id"]).select(
        "log_id",
        attr.alias("attribute"),
        ad.alias("ad"),
        json_text(attr, "$.poi_id").alias("json_poi_id"),
        (ad.isNull() | (ad == "")).alias("ad_missing_or_empty"),
    )


ENTRY_NESTED_JSON_SQL = """
WITH a AS (
    SELECT DISTINCT log_id,
           CASE WHEN json_valid(entry_detail) THEN entry_detail ->> '$.attribute' END AS attr
    FROM entry_events
), b AS (
    SELECT log_id, attr,
           CASE WHEN json_valid(attr) THEN attr ->> '$.ad' END AS ad,
           CASE WHEN json_valid(attr) THEN attr ->> '$.poi_id' END AS json_poi_id
    FROM a
)
SELECT log_id, attr AS attribute, ad, json_poi_id, (ad IS NULL OR ad = '') AS ad_missing_or_empty
FROM b
"""


def run_entry_nested_json(spark: SparkSession, root: str) -> DataFrame:
    return entry_nested_json(read_table(spark, root, "entry_events"))


def entry_json_scalar(entries: DataFrame) -> DataFrame:
    """Scalar JSON values as text: the page, and the attribute when it is encoded as text."""
    detail = F.col("entry_detail")
    return entries.select(
        "log_id",
        json_scalar(detail, "$.page").alias("page"),
        json_scalar(detail, "$.attribute").alias("attribute_scalar"),
    ).distinct()


ENTRY_JSON_SCALAR_SQL = """
WITH a AS (SELECT DISTINCT log_id, entry_detail AS d FROM entry_events)
SELECT log_id,
       CASE WHEN json_valid(d) AND json_type(d, '$.page') NOT IN ('OBJECT', 'ARRAY', 'NULL')
            THEN d ->> '$.page' END AS page,
       CASE WHEN json_valid(d) AND json_type(d, '$.attribute') NOT IN ('OBJECT', 'ARRAY', 'NULL')
            THEN d ->> '$.attribute' END AS attribute_scalar
FROM a
"""


def run_entry_json_scalar(spark: SparkSession, root: str) -> DataFrame:
    return entry_json_scalar(read_table(spark, root, "entry_events"))


def peak_days(order_facts: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` days with the most orders: ``dt`` and ``orders``; the earlier day first where they are equal."""
    placed = order_facts.groupBy("order_id").agg(F.min("dt").alias("dt")).groupBy("dt").agg(F.count("*").alias("orders"))
    order = Window.orderBy(F.desc("orders"), "dt")
    return placed.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).select("dt", "orders")


def entries_of_days(entry_log: DataFrame, days: DataFrame) -> DataFrame:
    """Entries per day and entry code, and their share of the day, for the ``days`` (``dt``, ``orders``).

    ``entry_log`` is partitioned by ``dt``. The days are few and sent to every task, and Spark reads only
    their partitions.
    """
    per_code = (
        entry_log.join(F.broadcast(days), "dt").groupBy("dt", "orders", "entry_event_id")
        .agg(F.count_distinct("log_id").alias("entries"))
    )
    share = F.col("entries") / F.sum("entries").over(Window.partitionBy("dt"))
    return per_code.select("dt", "entry_event_id", "orders", "entries", share.alias("share"))


PEAK_DAY_ENTRIES_SQL = """
WITH placed AS (SELECT order_id, min(dt) AS dt FROM order_facts GROUP BY order_id),
days AS (SELECT dt, count(*) AS orders FROM placed GROUP BY dt ORDER BY orders DESC, dt LIMIT 5)
SELECT dt, entry_event_id, any_value(orders) AS orders, count(DISTINCT log_id) AS entries,
       count(DISTINCT log_id) / sum(count(DISTINCT log_id)) OVER (PARTITION BY dt) AS share
FROM entry_events JOIN days USING (dt) GROUP BY dt, entry_event_id
"""


def run_peak_day_entries(spark: SparkSession, root: str) -> DataFrame:
    """Store the entry log by day, then report the five busiest order days from it."""
    path = f"{fresh_dir(spark, 'entry-log')}/entry_events"
    write_partitioned(read_table(spark, root, "entry_events"), path, mode="replace_all")
    log = spark.read.schema(ENTRY_EVENTS).parquet(path)
    return entries_of_days(log, peak_days(read_table(spark, root, "order_facts")))
