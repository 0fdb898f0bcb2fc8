"""Order reports over ``order_facts``: totals, counts, statistics, percentiles, skew-safe
aggregates, projections and per-row derived columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymart.functions.scalars import exact_mean
from daymart.operators.aggregates import totals_with_distinct
from daymart.operators.dedup import orders_as_placed
from daymart.plans import sql
from daymart.sources.warehouse import read_table


def merchant_order_totals(order_facts: DataFrame) -> DataFrame:
    """Per day and merchant: stored rows, rows with a price, and the price sum."""
    return order_facts.groupBy("dt", "poi_id").agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.count("original_price").alias("priced_rows"),
        F.sum("original_price").alias("revenue"),
    )


MERCHANT_ORDER_TOTALS_SQL = """
SELECT dt, poi_id, count(*) AS order_rows, count(original_price) AS priced_rows,
       CAST(sum(original_price) AS DECIMAL(28,2)) AS revenue
FROM order_facts GROUP BY dt, poi_id
"""


def run_merchant_order_totals(spark: SparkSession, root: str) -> DataFrame:
    return merchant_order_totals(read_table(spark, root, "order_facts"))


def order_count_variants(order_facts: DataFrame) -> DataFrame:
    """Per day: count(*), count(1) and the non-null counts of user and price."""
    return order_facts.groupBy("dt").agg(
        F.count("*").alias("count_star"),
        F.count(F.lit(1)).alias("count_one"),
        F.count("user_id").alias("count_user"),
        F.count("original_price").alias("count_price"),
    )


ORDER_COUNT_VARIANTS_SQL = """
SELECT dt, count(*) AS count_star, count(1) AS count_one, count(user_id) AS count_user,
       count(original_price) AS count_price
FROM order_facts GROUP BY dt
"""


def run_order_count_variants(spark: SparkSession, root: str) -> DataFrame:
    return order_count_variants(read_table(spark, root, "order_facts"))


def city_order_stats(order_facts: DataFrame) -> DataFrame:
    """Per city: sum, exact mean, extremes, population and sample variance of prices."""
    price = F.col("original_price")
    return order_facts.groupBy("city_id").agg(
        F.sum(price).alias("price_sum"),
        exact_mean(F.sum(price), F.count(price)).alias("price_avg"),
        F.min(price).alias("price_min"),
        F.max(price).alias("price_max"),
        F.var_pop(price.cast("double")).alias("var_pop"),
        F.var_samp(price.cast("double")).alias("var_samp"),
    )


CITY_ORDER_STATS_SQL = f"""
SELECT city_id, CAST(sum(original_price) AS DECIMAL(28,2)) AS price_sum,
       {sql.exact_mean("original_price")} AS price_avg,
       min(original_price) AS price_min, max(original_price) AS price_max,
       var_pop(CAST(original_price AS DOUBLE)) AS var_pop,
       var_samp(CAST(original_price AS DOUBLE)) AS var_samp
FROM order_facts GROUP BY city_id
"""


def run_city_order_stats(spark: SparkSession, root: str) -> DataFrame:
    return city_order_stats(read_table(spark, root, "order_facts"))


def user_daily_merchant_set(order_facts: DataFrame) -> DataFrame:
    """Per user and day, the sorted distinct merchants ordered from.

    Distinct (user, day, merchant) triples are formed first by a shuffle on all three, so the
    final list per group is built from distinct values only.
    """
    triples = (
        order_facts.where(F.col("user_id").isNotNull())
        .select("user_id", "dt", "poi_id")
        .distinct()
    )
    return triples.groupBy("user_id", "dt").agg(
        F.sort_array(F.collect_list("poi_id")).alias("poi_ids")
    )


USER_DAILY_MERCHANT_SET_SQL = """
SELECT user_id, dt, list_sort(list(DISTINCT poi_id) FILTER (WHERE poi_id IS NOT NULL)) AS poi_ids
FROM order_facts WHERE user_id IS NOT NULL GROUP BY user_id, dt
"""


def run_user_daily_merchant_set(spark: SparkSession, root: str) -> DataFrame:
    return user_daily_merchant_set(read_table(spark, root, "order_facts"))


def city_price_percentile_exact(order_facts: DataFrame) -> DataFrame:
    """Per city, the exact interpolated median and 90th percentile of prices.

    ``percentile`` keeps a count per distinct value (not every row) and merges partial maps, so
    its memory follows the number of distinct prices of a city.
    """
    price = F.col("original_price").cast("double")
    return order_facts.groupBy("city_id").agg(
        F.percentile(price, 0.5).alias("p50"),
        F.percentile(price, 0.9).alias("p90"),
    )


CITY_PRICE_PERCENTILE_EXACT_SQL = """
SELECT city_id,
       quantile_cont(CAST(original_price AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(original_price AS DOUBLE), 0.9) AS p90
FROM order_facts GROUP BY city_id
"""


def run_city_price_percentile_exact(spark: SparkSession, root: str) -> DataFrame:
    return city_price_percentile_exact(read_table(spark, root, "order_facts"))


def city_price_percentile_approx(order_facts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per city, approximate median and 90th percentile from a mergeable sketch whose rank
    error is at most n / ``accuracy``; each answer is one of the city's prices."""
    q = F.percentile_approx("original_price", [0.5, 0.9], accuracy)
    return (
        order_facts.groupBy("city_id")
        .agg(q.alias("_q"))
        .select("city_id", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def run_city_price_percentile_approx(spark: SparkSession, root: str) -> DataFrame:
    return city_price_percentile_approx(read_table(spark, root, "order_facts"))


def merchant_skew_aggregate(order_facts: DataFrame) -> DataFrame:
    """Per merchant: rows, revenue, exact mean price and distinct users, computed in two stages
    so the rows of a merchant holding a large share of the table are spread over many tasks."""
    t = totals_with_distinct(order_facts, ["poi_id"], "original_price", "user_id", prefix="_")
    return t.select(
        "poi_id",
        F.col("_rows").alias("order_rows"),
        F.col("_sum").alias("revenue"),
        F.col("_avg").alias("price_avg"),
        F.col("_distinct").alias("users"),
    )


MERCHANT_SKEW_AGGREGATE_SQL = f"""
SELECT poi_id, count(*) AS order_rows, CAST(sum(original_price) AS DECIMAL(28,2)) AS revenue,
       {sql.exact_mean("original_price")} AS price_avg, count(DISTINCT user_id) AS users
FROM order_facts GROUP BY poi_id
"""


def run_merchant_skew_aggregate(spark: SparkSession, root: str) -> DataFrame:
    return merchant_skew_aggregate(read_table(spark, root, "order_facts"))


def merchant_hot_key_report(order_facts: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Per order day: the merchants (a null merchant is one key too) whose raw order rows are
    more than ``min_share`` of the day's rows, with their rows, the day's rows and the share.

    These are the keys that would overfill one task of a join or grouping on the merchant;
    the report shows where salting is worth it. Rows are counted per (day, merchant) with a
    map-side combine, and the day totals come from those counts (one row per day), so no task
    ever holds one day's rows.
    """
    per_key = order_facts.groupBy("dt", "poi_id").agg(F.count(F.lit(1)).alias("rows"))
    per_day = per_key.groupBy("dt").agg(F.sum("rows").alias("day_rows"))
    share = F.col("rows") / F.col("day_rows")
    return (
        per_key.join(per_day, "dt")
        .where(share > F.lit(min_share))
        .select("dt", "poi_id", "rows", "day_rows", share.alias("share"))
    )


MERCHANT_HOT_KEY_REPORT_SQL = """
WITH per_key AS (SELECT dt, poi_id, count(*) AS rows FROM order_facts GROUP BY dt, poi_id),
per_day AS (SELECT dt, sum(rows) AS day_rows FROM per_key GROUP BY dt)
SELECT k.dt, k.poi_id, k.rows, d.day_rows, k.rows / d.day_rows AS share
FROM per_key k JOIN per_day d ON k.dt = d.dt
WHERE k.rows / d.day_rows > 0.01
"""


def run_merchant_hot_key_report(spark: SparkSession, root: str) -> DataFrame:
    return merchant_hot_key_report(read_table(spark, root, "order_facts"))


def merchant_high_revenue_days(order_facts: DataFrame, threshold: str = "10000.00") -> DataFrame:
    """Orders per day, city and merchant whose summed price is above ``threshold`` (HAVING)."""
    orders = orders_as_placed(order_facts, ["poi_id", "city_id", "original_price"])
    return (
        orders.groupBy("dt", "city_id", "poi_id")
        .agg(F.sum("original_price").alias("revenue"))
        .where(F.col("revenue") > F.lit(threshold).cast("decimal(18,2)"))
    )


MERCHANT_HIGH_REVENUE_DAYS_SQL = f"""
WITH {sql.ORDERS_AS_PLACED}
SELECT dt, city_id, poi_id, CAST(sum(original_price) AS DECIMAL(28,2)) AS revenue
FROM orders_as_placed GROUP BY dt, city_id, poi_id
HAVING sum(original_price) > 10000.00
"""


def run_merchant_high_revenue_days(spark: SparkSession, root: str) -> DataFrame:
    return merchant_high_revenue_days(read_table(spark, root, "order_facts"))


def order_projection(order_facts: DataFrame) -> DataFrame:
    """Aliases and computed columns over every stored row (duplicates kept)."""
    price = F.col("original_price")
    return order_facts.select(
        "order_id",
        "dt",
        price.alias("price"),
        (price - F.col("actual_pay")).alias("discount"),
        (price * 100).cast("bigint").alias("cents"),
    )


ORDER_PROJECTION_SQL = """
SELECT order_id, dt, original_price AS price,
       CAST(original_price - actual_pay AS DECIMAL(19,2)) AS discount,
       CAST(original_price * 100 AS BIGINT) AS cents
FROM order_facts
"""


def run_order_projection(spark: SparkSession, root: str) -> DataFrame:
    return order_projection(read_table(spark, root, "order_facts"))


def orders_in_price_range(
    order_facts: DataFrame,
    low: str = "20.00",
    high: str = "30.00",
    first_day: str = "20231101",
    last_day: str = "20231107",
) -> DataFrame:
    """Rows with price and day key inside closed ranges; both filters reach the Parquet scan."""
    price = F.col("original_price")
    return order_facts.where(
        price.between(F.lit(low).cast("decimal(18,2)"), F.lit(high).cast("decimal(18,2)"))
        & F.col("dt").between(first_day, last_day)
    )


ORDERS_IN_PRICE_RANGE_SQL = """
SELECT * FROM order_facts
WHERE original_price BETWEEN 20.00 AND 30.00 AND dt BETWEEN '20231101' AND '20231107'
"""


def run_orders_in_price_range(spark: SparkSession, root: str) -> DataFrame:
    return orders_in_price_range(read_table(spark, root, "order_facts"))


def order_scalar_columns(order_facts: DataFrame) -> DataFrame:
    """if / coalesce / concat / length over each stored row."""
    oid = F.col("order_id").cast("string")
    return order_facts.select(
        "order_id",
        "dt",
        F.coalesce(F.col("original_price"), F.lit(0).cast("decimal(18,2)")).alias("price_or_zero"),
        F.when(F.col("actual_pay") < F.col("original_price"), F.lit("discounted"))
        .otherwise(F.lit("full"))
        .alias("pay_flag"),
        F.concat(oid, F.lit(";"), F.col("dt")).alias("label"),
        F.concat(oid, F.lit(";"), F.col("user_id").cast("string")).alias("label_user"),
        F.length("order_status").alias("status_len"),
    )


ORDER_SCALAR_COLUMNS_SQL = """
SELECT order_id, dt, coalesce(original_price, 0.00) AS price_or_zero,
       CASE WHEN actual_pay < original_price THEN 'discounted' ELSE 'full' END AS pay_flag,
       CAST(order_id AS VARCHAR) || ';' || dt AS label,
       CAST(order_id AS VARCHAR) || ';' || CAST(user_id AS VARCHAR) AS label_user,
       CAST(length(order_status) AS INTEGER) AS status_len
FROM order_facts
"""


def run_order_scalar_columns(spark: SparkSession, root: str) -> DataFrame:
    return order_scalar_columns(read_table(spark, root, "order_facts"))
