"""Reports that combine several tables or follow merchants and users over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daymart.functions.dates import day_key_to_date
from daymart.operators.dedup import orders_as_placed, orders_dated_between
from daymart.operators.joins import skew_join
from daymart.operators.ranking import Outputs, ranked
from daymart.plans import sql
from daymart.session import fresh_dir, fresh_name
from daymart.sources.versioned import create_versioned, partition_keys, replace_partitions
from daymart.sources.warehouse import read_table

SNAPSHOT_VALUES = ["poi_name", "city_id", "geohash", "first_signed_at", "online_status"]


def merchant_change_history(poi_daily: DataFrame) -> DataFrame:
    """One row per stretch of snapshots in which a merchant's values stay the same.

    ``valid_until`` is the day from which the next version holds, null for the latest. A merchant
    has one snapshot per day at most, so its rows fit in one task.
    """
    by_day = Window.partitionBy("poi_id").orderBy("dt")
    values = F.struct(*SNAPSHOT_VALUES)
    starts = F.lag("dt").over(by_day).isNull() | ~F.lag(values).over(by_day).eqNullSafe(values)
    # Spread by merchant first: removing copies and both windows then need no further shuffle.
    snapshots = poi_daily.repartition("poi_id").dropDuplicates(["poi_id", "dt"])
    versions = (
        snapshots.withColumn("starts", starts.cast("bigint"))
        .withColumn("version", F.sum("starts").over(by_day))
        .groupBy("poi_id", "version", *SNAPSHOT_VALUES)
        .agg(F.min("dt").alias("valid_from"), F.count(F.lit(1)).alias("days"))
    )
    following = F.lead("valid_from").over(Window.partitionBy("poi_id").orderBy("version"))
    return versions.select(
        "poi_id", "version", *SNAPSHOT_VALUES, "valid_from", following.alias("valid_until"), "days"
    )


MERCHANT_CHANGE_HISTORY_SQL = """
WITH s AS (
    SELECT DISTINCT poi_id, dt, poi_name, city_id, geohash, first_signed_at, online_status
    FROM poi_daily
), flagged AS (
    SELECT *, CASE WHEN row_number() OVER w > 1
                    AND poi_name IS NOT DISTINCT FROM lag(poi_name) OVER w
                    AND city_id IS NOT DISTINCT FROM lag(city_id) OVER w
                    AND geohash IS NOT DISTINCT FROM lag(geohash) OVER w
                    AND first_signed_at IS NOT DISTINCT FROM lag(first_signed_at) OVER w
                    AND online_status IS NOT DISTINCT FROM lag(online_status) OVER w
                   THEN 0 ELSE 1 END AS starts
    FROM s WINDOW w AS (PARTITION BY poi_id ORDER BY dt)
), numbered AS (
    SELECT *, CAST(sum(starts) OVER (PARTITION BY poi_id ORDER BY dt) AS BIGINT) AS version FROM flagged
)
SELECT poi_id, version, any_value(poi_name) AS poi_name, any_value(city_id) AS city_id,
       any_value(geohash) AS geohash, any_value(first_signed_at) AS first_signed_at,
       any_value(online_status) AS online_status, min(dt) AS valid_from,
       lead(min(dt)) OVER (PARTITION BY poi_id ORDER BY version) AS valid_until, count(*) AS days
FROM numbered GROUP BY poi_id, version
"""


def run_merchant_change_history(spark: SparkSession, root: str) -> DataFrame:
    return merchant_change_history(read_table(spark, root, "poi_daily"))


def user_order_retention(order_facts: DataFrame) -> DataFrame:
    """Per day of first orders and number of days after it: how many of its users ordered then."""
    orders = orders_as_placed(order_facts, ["user_id"]).where(F.col("user_id").isNotNull())
    first = F.min("dt").over(Window.partitionBy("user_id"))
    active = orders.select("user_id", "dt").distinct().withColumn("cohort_dt", first)
    # From here on there is at most one row per pair of days.
    counts = active.groupBy("cohort_dt", "dt").agg(F.count(F.lit(1)).alias("users"))
    everyone = F.max(F.when(F.col("dt") == F.col("cohort_dt"), F.col("users")))
    after = F.datediff(day_key_to_date(F.col("dt")), day_key_to_date(F.col("cohort_dt")))
    return counts.withColumn("cohort_users", everyone.over(Window.partitionBy("cohort_dt"))).select(
        "cohort_dt", after.alias("days_after"), "users", "cohort_users",
        (F.col("users") / F.col("cohort_users")).alias("retention"),
    )


USER_ORDER_RETENTION_SQL = f"""
WITH {sql.ORDERS_AS_PLACED},
active AS (SELECT DISTINCT user_id, dt FROM orders_as_placed WHERE user_id IS NOT NULL),
cohorts AS (SELECT user_id, min(dt) AS cohort_dt FROM active GROUP BY user_id),
sizes AS (SELECT cohort_dt, count(*) AS cohort_users FROM cohorts GROUP BY cohort_dt)
SELECT cohort_dt,
       CAST(date_diff('day', strptime(cohort_dt, '%Y%m%d'), strptime(dt, '%Y%m%d')) AS INT) AS days_after,
       count(*) AS users, cohort_users, count(*) / cohort_users AS retention
FROM active JOIN cohorts USING (user_id) JOIN sizes USING (cohort_dt)
GROUP BY cohort_dt, dt, cohort_users
"""


def run_user_order_retention(spark: SparkSession, root: str) -> DataFrame:
    return user_order_retention(read_table(spark, root, "order_facts"))


def user_spend_ranking(order_facts: DataFrame) -> DataFrame:
    """All users in one ranking by what they spent.

    Ranks and shares depend only on how many users spent each amount, so they are computed once per
    distinct amount and joined back; only the quarters number the users themselves. The totals per
    user are written once, because both rankings and the join read them.
    """
    orders = orders_as_placed(order_facts, ["user_id", "original_price"])
    spend = F.coalesce(F.sum("original_price"), F.lit(0)).cast("decimal(28,2)")
    users = orders.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(spend.alias("spend"))
    path = fresh_dir(order_facts.sparkSession, "user-spend")
    users.write.parquet(path)
    users = order_facts.sparkSession.read.schema(users.schema).parquet(path)
    highest = F.col("spend").desc()
    amounts = ranked(
        users.groupBy("spend").agg(F.count(F.lit(1)).alias("n")), [], [highest],
        Outputs(row_number="den_rank", prefix_of="n"),
    )
    total, upto, n = (F.col(c).cast("bigint") for c in ("group_sum", "prefix_sum", "n"))
    figures = amounts.select(
        "spend",
        (upto - n + 1).alias("rnk"),
        F.col("den_rank").cast("bigint").alias("den_rank"),
        ((total - upto + n) / total).alias("cume_share"),
        F.when(total > 1, (total - upto) / (total - 1)).otherwise(0.0).alias("pct_rank"),
    )
    placed = ranked(users, [], [highest, F.col("user_id").asc()], Outputs(ntile=("tile", 4)))
    return skew_join(placed, figures, ["spend"]).select(
        "user_id", "l.spend", "rnk", "den_rank", "tile", "cume_share", "pct_rank"
    )


USER_SPEND_RANKING_SQL = f"""
WITH {sql.ORDERS_AS_PLACED},
users AS (
    SELECT user_id, CAST(coalesce(sum(original_price), 0) AS DECIMAL(28,2)) AS spend
    FROM orders_as_placed WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT user_id, spend, rank() OVER (ORDER BY spend DESC) AS rnk,
       dense_rank() OVER (ORDER BY spend DESC) AS den_rank,
       CAST(ntile(4) OVER (ORDER BY spend DESC, user_id) AS INT) AS tile,
       cume_dist() OVER (ORDER BY spend) AS cume_share,
       percent_rank() OVER (ORDER BY spend) AS pct_rank
FROM users
"""


def run_user_spend_ranking(spark: SparkSession, root: str) -> DataFrame:
    return user_spend_ranking(read_table(spark, root, "order_facts"))


def top_fifth_daily_revenue(order_facts: DataFrame) -> DataFrame:
    """Per day: revenue of the merchants in the top fifth of their city by orders, and of all."""
    orders = orders_as_placed(order_facts, ["poi_id", "city_id", "original_price"])
    merchants = orders.groupBy("dt", "city_id", "poi_id").agg(
        F.count(F.lit(1)).alias("ord_num"), F.sum("original_price").alias("ori_amt")
    )
    order = [F.col("ord_num").desc(), F.col("poi_id").asc()]
    is_top = F.col("fifth") == 1
    return ranked(merchants, ["dt", "city_id"], order, Outputs(ntile=("fifth", 5))).groupBy("dt").agg(
        F.count(F.when(is_top, 1)).alias("top_merchants"),
        F.sum(F.when(is_top, F.col("ori_amt"))).cast("decimal(28,2)").alias("top_revenue"),
        F.sum("ori_amt").cast("decimal(28,2)").alias("revenue"),
    )


TOP_FIFTH_DAILY_REVENUE_SQL = f"""
WITH {sql.ORDERS_AS_PLACED},
merchants AS (
    SELECT dt, city_id, poi_id, count(*) AS ord_num, sum(original_price) AS ori_amt
    FROM orders_as_placed GROUP BY dt, city_id, poi_id
), cut AS (
    SELECT *, ntile(5) OVER (PARTITION BY dt, city_id ORDER BY ord_num DESC, poi_id) AS fifth
    FROM merchants
)
SELECT dt, count(*) FILTER (WHERE fifth = 1) AS top_merchants,
       CAST(sum(ori_amt) FILTER (WHERE fifth = 1) AS DECIMAL(28,2)) AS top_revenue,
       CAST(sum(ori_amt) AS DECIMAL(28,2)) AS revenue
FROM cut GROUP BY dt
"""


def run_top_fifth_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    return top_fifth_daily_revenue(read_table(spark, root, "order_facts"))


def order_entry_attribution(
    order_facts: DataFrame, entry_events: DataFrame, window_hours: int = 24
) -> DataFrame:
    """Orders and revenue per day and app entry that last led the order's user to the merchant.

    The entry must be less than ``window_hours`` older than the order. Time is cut into stretches of
    that length, and each entry stands in its own and the next one, so a stretch holds all entries
    that its orders may be credited to and no user's whole history meets in one task.
    """
    length = window_hours * 3_600_000_000
    stretch = F.floor(F.col("at") / length)
    orders = orders_as_placed(
        order_facts.withColumn("at", F.unix_micros("submitted_at")),
        ["poi_id", "user_id", "original_price", "at"],
    )
    known = F.col("user_id").isNotNull() & F.col("poi_id").isNotNull()
    entries = entry_events.where(known).select(
        "user_id", "poi_id", F.unix_micros("event_time").alias("at"), "log_id", "entry_event_id"
    )
    entries = entries.withColumn("stretch", F.explode(F.array(stretch, stretch + 1)))
    rows = orders.where(known).withColumn("stretch", stretch).unionByName(entries, allowMissingColumns=True)
    # Of rows at one moment, entries come first, so that the order sees them.
    earlier = Window.partitionBy("user_id", "poi_id", "stretch").orderBy(
        "at", F.col("log_id").asc_nulls_last()
    ).rowsBetween(Window.unboundedPreceding, 0)
    entry = F.when(F.col("log_id").isNotNull(), F.struct("at", "entry_event_id"))
    credited = (
        rows.withColumn("entry", F.last(entry, ignorenulls=True).over(earlier))
        .where("order_id is not null")
        .select("dt", "original_price",
                F.when(F.col("at") - F.col("entry.at") < length, F.col("entry.entry_event_id")).alias("entry_event_id"))
    )
    others = orders.where(~known).select("dt", "original_price", F.lit(None).cast("string").alias("entry_event_id"))
    return credited.unionByName(others).groupBy("dt", "entry_event_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("original_price").cast("decimal(28,2)").alias("revenue")
    )


ORDER_ENTRY_ATTRIBUTION_SQL = """
WITH firsts AS (SELECT order_id, min(dt) AS dt FROM order_facts GROUP BY order_id),
orders AS (
    SELECT order_id, dt, max(poi_id) AS poi_id, max(user_id) AS user_id,
           max(original_price) AS original_price, max(submitted_at) AS submitted_at
    FROM order_facts JOIN firsts USING (order_id, dt) GROUP BY order_id, dt
), matched AS (
    SELECT o.order_id, arg_max(e.entry_event_id, (e.event_time, e.log_id)) AS entry_event_id
    FROM orders o JOIN entry_events e ON e.user_id = o.user_id AND e.poi_id = o.poi_id
     AND e.event_time <= o.submitted_at AND e.event_time > o.submitted_at - INTERVAL 24 HOUR
    GROUP BY o.order_id
)
SELECT dt, entry_event_id, count(*) AS orders, CAST(sum(original_price) AS DECIMAL(28,2)) AS revenue
FROM orders LEFT JOIN matched USING (order_id) GROUP BY dt, entry_event_id
"""


def run_order_entry_attribution(spark: SparkSession, root: str) -> DataFrame:
    return order_entry_attribution(
        read_table(spark, root, "order_facts"), read_table(spark, root, "entry_events")
    )


MERCHANT_MART = (
    "poi_id bigint, city_id int, orders bigint, revenue decimal(28,2), entries bigint, "
    "reviews bigint, rating_avg double, dt string"
)


def merchant_daily_mart(
    poi_daily: DataFrame,
    order_facts: DataFrame,
    entry_events: DataFrame,
    poi_reviews: DataFrame,
    days: list[str] | None = None,
) -> DataFrame:
    """Per day and merchant seen in any table: city, orders, revenue, app entries and reviews.

    Each table is reduced to one row per day and merchant before they are brought together. With
    ``days``, only these days are read and built.
    """
    def wanted(table: DataFrame) -> DataFrame:
        return table.where(F.col("dt").isin(*days)) if days else table

    columns = ["poi_id", "original_price"]
    placed = (
        wanted(orders_dated_between(order_facts, min(days), max(days), columns))
        if days else orders_as_placed(order_facts, columns)
    )
    keys, one = ["dt", "poi_id"], F.count(F.lit(1))
    parts = [
        wanted(poi_daily).groupBy(*keys).agg(F.max("city_id").alias("city_id")),
        placed.groupBy(*keys).agg(one.alias("orders"), F.sum("original_price").alias("revenue")),
        wanted(entry_events).where("poi_id is not null").select(*keys, "log_id").distinct()
        .groupBy(*keys).agg(one.alias("entries")),
        wanted(poi_reviews).select(*keys, "review_id", "rating").distinct()
        .groupBy(*keys).agg(one.alias("reviews"), F.avg("rating").alias("rating_avg")),
    ]
    together = parts[0]
    for part in parts[1:]:
        together = together.unionByName(part, allowMissingColumns=True)
    count = lambda name: F.coalesce(F.max(name), F.lit(0)).alias(name)
    return together.groupBy(*keys).agg(
        F.max("city_id").alias("city_id"), count("orders"),
        F.max("revenue").cast("decimal(28,2)").alias("revenue"), count("entries"), count("reviews"),
        F.max("rating_avg").alias("rating_avg"),
    )


MERCHANT_DAILY_MART_SQL = f"""
WITH {sql.ORDERS_AS_PLACED},
o AS (SELECT dt, poi_id, count(*) AS orders, sum(original_price) AS revenue
      FROM orders_as_placed GROUP BY dt, poi_id),
e AS (SELECT dt, poi_id, count(DISTINCT log_id) AS entries
      FROM entry_events WHERE poi_id IS NOT NULL GROUP BY dt, poi_id),
r AS (SELECT dt, poi_id, count(*) AS reviews, avg(rating) AS rating_avg
      FROM (SELECT DISTINCT dt, poi_id, review_id, rating FROM poi_reviews) GROUP BY dt, poi_id),
p AS (SELECT DISTINCT dt, poi_id, city_id FROM poi_daily)
SELECT dt, poi_id, city_id, coalesce(orders, 0) AS orders, CAST(revenue AS DECIMAL(28,2)) AS revenue,
       coalesce(entries, 0) AS entries, coalesce(reviews, 0) AS reviews, rating_avg
FROM p FULL JOIN o USING (dt, poi_id) FULL JOIN e USING (dt, poi_id) FULL JOIN r USING (dt, poi_id)
"""


def rebuild_merchant_mart(
    table: str, sources: Sequence[DataFrame], days: list[str] | None = None
) -> None:
    """Build ``days`` (or all) of the mart table ``table``, which is made if missing, from ``sources``: the
    tables that ``merchant_daily_mart`` takes, in its order.

    Only the partitions of these days are replaced. A day without rows in any source ends up empty.
    """
    spark = sources[0].sparkSession
    create_versioned(spark, table, T.StructType.fromDDL(MERCHANT_MART))
    columns = spark.table(table).columns
    replace_partitions(merchant_daily_mart(*sources, days=days).select(*columns), table, days or partition_keys(spark, table))


def run_merchant_daily_mart(spark: SparkSession, root: str) -> DataFrame:
    """Build the mart of all days in a new table partitioned by day."""
    names = ("poi_daily", "order_facts", "entry_events", "poi_reviews")
    table = fresh_name("merchant_mart")
    rebuild_merchant_mart(table, [read_table(spark, root, name) for name in names])
    return spark.table(table).select(
        "dt", "poi_id", "city_id", "orders", "revenue", "entries", "reviews", "rating_avg"
    )
