"""Merchant reports: top-fifth revenue, revenue rankings and shares, penetration, signings and
geohash neighbourhoods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymart.functions.dates import epoch_seconds_to_day_key
from daymart.operators.dedup import orders_as_placed, orders_dated_between
from daymart.operators.joins import skew_join
from daymart.operators.ranking import Outputs, ranked, ranked_by_value
from daymart.plans import sql
from daymart.sources.warehouse import read_table


def top_tile_revenue(
    orders: DataFrame,
    group: str = "city_id",
    entity: str = "poi_id",
    amount: str = "original_price",
    tiles: int = 5,
    per_group: bool = True,
) -> DataFrame:
    """Revenue of the entities in the first of ``tiles`` groups by order count.

    Entities are ordered by order count descending, then by id, and cut with NTILE within each
    ``group``; with ``per_group=False`` the first-tile revenue of all groups is summed into one row.
    """
    per_entity = orders.groupBy(group, entity).agg(
        F.count(F.lit(1)).alias("ord_num"), F.sum(amount).alias("ori_amt")
    )
    tiled = ranked(
        per_entity,
        [group],
        [F.col("ord_num").desc(), F.col(entity).asc()],
        Outputs(ntile=("rn", tiles)),
    )
    first = tiled.where(F.col("rn") == 1)
    if not per_group:
        return first.agg(F.sum("ori_amt").alias("top_revenue"))
    return first.groupBy(group).agg(
        F.count(F.lit(1)).alias("top_merchants"), F.sum("ori_amt").alias("top_revenue")
    )


def merchant_top_quintile_revenue(order_facts: DataFrame, day: str = "20231101") -> DataFrame:
    """For one day, per city, the revenue of the top fifth of merchants by order count.

    Orders are dated by their first day; only the day's rows are reduced, after dropping orders
    already seen on an earlier day.
    """
    orders = orders_dated_between(order_facts, day, day, ["poi_id", "city_id", "original_price"])
    return top_tile_revenue(orders).select(
        "city_id", "top_merchants", F.col("top_revenue").cast("decimal(28,2)")
    )


MERCHANT_TOP_QUINTILE_REVENUE_SQL = f"""
WITH {sql.ORDERS_AS_PLACED},
per_poi AS (
    SELECT city_id, poi_id, count(*) AS ord_num, sum(original_price) AS ori_amt
    FROM orders_as_placed WHERE dt = '20231101' GROUP BY city_id, poi_id
),
tiled AS (
    SELECT *, ntile(5) OVER (PARTITION BY city_id ORDER BY ord_num DESC, poi_id) AS rn
    FROM per_poi
)
SELECT city_id, count(*) AS top_merchants, CAST(sum(ori_amt) AS DECIMAL(28,2)) AS top_revenue
FROM tiled WHERE rn = 1 GROUP BY city_id
"""


def run_merchant_top_quintile_revenue(spark: SparkSession, root: str) -> DataFrame:
    return merchant_top_quintile_revenue(read_table(spark, root, "order_facts"))


def merchant_day_revenue(order_facts: DataFrame) -> DataFrame:
    """Summed price per day and merchant over stored rows (null when no row has a price)."""
    return order_facts.groupBy("dt", "poi_id").agg(F.sum("original_price").alias("revenue"))


def merchant_revenue_rank(order_facts: DataFrame) -> DataFrame:
    """RANK of each merchant's day revenue within the day, highest first, nulls last."""
    return ranked_by_value(
        merchant_day_revenue(order_facts),
        ["dt"],
        "revenue",
        F.col("revenue").desc_nulls_last(),
        Outputs(rank="rnk"),
    )


MERCHANT_REVENUE_RANK_SQL = """
WITH r AS (SELECT dt, poi_id, CAST(sum(original_price) AS DECIMAL(28,2)) AS revenue
           FROM order_facts GROUP BY dt, poi_id)
SELECT dt, poi_id, revenue,
       CAST(rank() OVER (PARTITION BY dt ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS rnk
FROM r
"""


def run_merchant_revenue_rank(spark: SparkSession, root: str) -> DataFrame:
    return merchant_revenue_rank(read_table(spark, root, "order_facts"))


def merchant_revenue_dense_rank(order_facts: DataFrame) -> DataFrame:
    """DENSE_RANK of each merchant's day revenue within the day, highest first, nulls last."""
    return ranked_by_value(
        merchant_day_revenue(order_facts),
        ["dt"],
        "revenue",
        F.col("revenue").desc_nulls_last(),
        Outputs(dense_rank="den_rank"),
    )


MERCHANT_REVENUE_DENSE_RANK_SQL = """
WITH r AS (SELECT dt, poi_id, CAST(sum(original_price) AS DECIMAL(28,2)) AS revenue
           FROM order_facts GROUP BY dt, poi_id)
SELECT dt, poi_id, revenue,
       CAST(dense_rank() OVER (PARTITION BY dt ORDER BY revenue DESC NULLS LAST) AS INTEGER)
           AS den_rank
FROM r
"""


def run_merchant_revenue_dense_rank(spark: SparkSession, root: str) -> DataFrame:
    return merchant_revenue_dense_rank(read_table(spark, root, "order_facts"))


def merchant_revenue_cume_dist(order_facts: DataFrame, poi_daily: DataFrame) -> DataFrame:
    """CUME_DIST of each merchant's day revenue (null price as 0) within its day and city.

    Revenue is summed per (day, merchant) before the snapshot join, so both join sides hold one
    row per key and a merchant with a large share of orders cannot skew the join.
    """
    orders = orders_as_placed(order_facts, ["poi_id", "original_price"])
    revenue = orders.groupBy("dt", "poi_id").agg(
        F.sum(F.coalesce(F.col("original_price"), F.lit(0).cast("decimal(18,2)"))).alias("revenue")
    )
    snapshot = poi_daily.select("poi_id", "dt", "city_id").dropDuplicates(["poi_id", "dt"])
    placed = revenue.join(snapshot, ["poi_id", "dt"])
    out = ranked_by_value(
        placed, ["dt", "city_id"], "revenue", F.col("revenue").asc(), Outputs(cume_dist="rn")
    )
    return out.select("dt", "city_id", "poi_id", "revenue", "rn")


MERCHANT_REVENUE_CUME_DIST_SQL = f"""
WITH {sql.ORDERS_AS_PLACED},
snap AS (SELECT DISTINCT poi_id, dt, city_id FROM poi_daily),
rev AS (
    SELECT o.dt, s.city_id, o.poi_id,
           CAST(sum(coalesce(o.original_price, 0)) AS DECIMAL(28,2)) AS revenue
    FROM orders_as_placed o JOIN snap s ON o.poi_id = s.poi_id AND o.dt = s.dt
    GROUP BY o.dt, s.city_id, o.poi_id
)
SELECT dt, city_id, poi_id, revenue,
       cume_dist() OVER (PARTITION BY dt, city_id ORDER BY revenue) AS rn
FROM rev
"""


def run_merchant_revenue_cume_dist(spark: SparkSession, root: str) -> DataFrame:
    return merchant_revenue_cume_dist(
        read_table(spark, root, "order_facts"), read_table(spark, root, "poi_daily")
    )


def merchant_penetration(
    poi_daily: DataFrame,
    order_facts: DataFrame,
    begin: str = "20231101",
    end: str = "20231130",
) -> DataFrame:
    """Per city over [begin, end]: listed merchants, those with an order, and their share."""
    orders = orders_dated_between(order_facts, begin, end, ["poi_id"])
    active = (
        orders.select("poi_id")
        .distinct()
        .withColumn("_active", F.lit(1))
    )
    listed = (
        poi_daily.where(F.col("dt").between(begin, end)).select("city_id", "poi_id").distinct()
    )
    counted = listed.join(active, ["poi_id"], "left").groupBy("city_id").agg(
        F.count(F.lit(1)).alias("listed"), F.count("_active").alias("active")
    )
    return counted.select(
        F.lit(f"{begin}~{end}").alias("dt_time"),
        "city_id",
        "listed",
        "active",
        (F.col("active") / F.col("listed")).alias("penetration"),
    )


MERCHANT_PENETRATION_SQL = f"""
WITH {sql.ORDERS_AS_PLACED},
active AS (SELECT DISTINCT poi_id FROM orders_as_placed WHERE dt BETWEEN '20231101' AND '20231130'),
listed AS (SELECT DISTINCT city_id, poi_id FROM poi_daily WHERE dt BETWEEN '20231101' AND '20231130')
SELECT '20231101~20231130' AS dt_time, l.city_id, count(*) AS listed, count(a.poi_id) AS active,
       count(a.poi_id) / count(*) AS penetration
FROM listed l LEFT JOIN active a ON l.poi_id = a.poi_id
GROUP BY l.city_id
"""


def run_merchant_penetration(spark: SparkSession, root: str) -> DataFrame:
    return merchant_penetration(
        read_table(spark, root, "poi_daily"), read_table(spark, root, "order_facts")
    )


def merchant_first_signing(poi_daily: DataFrame, zone: str = "UTC") -> DataFrame:
    """Per day, distinct merchants whose first signing (Unix seconds, as a day in ``zone``)
    falls on that day; 0 for days without one."""
    flagged = F.when(
        epoch_seconds_to_day_key(F.col("first_signed_at"), zone) == F.col("dt"), F.col("poi_id")
    )
    return poi_daily.groupBy("dt").agg(F.count_distinct(flagged).alias("first_signing_pois"))


MERCHANT_FIRST_SIGNING_SQL = """
SELECT dt, count(DISTINCT CASE WHEN strftime(make_timestamp(first_signed_at * 1000000), '%Y%m%d') = dt
                               THEN poi_id END) AS first_signing_pois
FROM poi_daily GROUP BY dt
"""


def run_merchant_first_signing(spark: SparkSession, root: str) -> DataFrame:
    return merchant_first_signing(read_table(spark, root, "poi_daily"))


def first_signing_flags(poi_daily: DataFrame, zone: str = "UTC") -> DataFrame:
    """Per merchant snapshot day: the merchant id when that day is its first-signing day (Unix
    seconds read as a day in ``zone``), else null - the per-row flag that daily signing counts
    are built from. Repeated snapshot rows give one row."""
    snaps = poi_daily.select("poi_id", "dt", "first_signed_at").dropDuplicates(["poi_id", "dt"])
    signed_today = epoch_seconds_to_day_key(F.col("first_signed_at"), zone) == F.col("dt")
    return snaps.select(
        "poi_id", "dt", F.when(signed_today, F.col("poi_id")).alias("first_signing_poi")
    )


FIRST_SIGNING_FLAGS_SQL = """
SELECT DISTINCT poi_id, dt,
       CASE WHEN strftime(make_timestamp(first_signed_at * 1000000), '%Y%m%d') = dt THEN poi_id END
           AS first_signing_poi
FROM poi_daily
"""


def run_first_signing_flags(spark: SparkSession, root: str) -> DataFrame:
    return first_signing_flags(read_table(spark, root, "poi_daily"))


def signing_day_keys(poi_daily: DataFrame) -> DataFrame:
    """Distinct (merchant, first signing) pairs with the signing day in UTC and UTC+8."""
    pairs = poi_daily.select("poi_id", "first_signed_at").distinct()
    sec = F.col("first_signed_at")
    return pairs.select(
        "poi_id",
        "first_signed_at",
        epoch_seconds_to_day_key(sec, "UTC").alias("sign_dt_utc"),
        epoch_seconds_to_day_key(sec, "+08:00").alias("sign_dt_cst"),
    )


SIGNING_DAY_KEYS_SQL = """
SELECT DISTINCT poi_id, first_signed_at,
       strftime(make_timestamp(first_signed_at * 1000000), '%Y%m%d') AS sign_dt_utc,
       strftime(make_timestamp((first_signed_at + 28800) * 1000000), '%Y%m%d') AS sign_dt_cst
FROM poi_daily
"""


def run_signing_day_keys(spark: SparkSession, root: str) -> DataFrame:
    return signing_day_keys(read_table(spark, root, "poi_daily"))


def distinct_merchant_cities(poi_daily: DataFrame) -> DataFrame:
    """Distinct (merchant, city) pairs; a GROUP BY and a DISTINCT plan identically."""
    return poi_daily.select("poi_id", "city_id").distinct()


DISTINCT_MERCHANT_CITIES_SQL = "SELECT DISTINCT poi_id, city_id FROM poi_daily"


def run_distinct_merchant_cities(spark: SparkSession, root: str) -> DataFrame:
    return distinct_merchant_cities(read_table(spark, root, "poi_daily"))


def pois_per_geohash(poi_daily: DataFrame, rows_per_task: int | None = None) -> DataFrame:
    """Each merchant-day with the number of merchants in its geohash cell that day.

    The cell sizes come from an aggregate (combined map-side) joined back null-safely - null
    geohashes form one group per day - with crowded cells salted so no task takes a whole cell.
    """
    merchants = poi_daily.select("dt", "poi_id", "geohash").dropDuplicates(["poi_id", "dt"])
    keyed = merchants.withColumn("_cell", F.struct("dt", "geohash"))
    sizes = keyed.groupBy("_cell").agg(F.count(F.lit(1)).alias("all_poi_num"))
    joined = skew_join(keyed, sizes, ["_cell"], rows_per_task)
    return joined.select("l.dt", "l.poi_id", "l.geohash", "r.all_poi_num")


POIS_PER_GEOHASH_SQL = """
WITH m AS (SELECT DISTINCT dt, poi_id, geohash FROM poi_daily)
SELECT dt, poi_id, geohash, count(*) OVER (PARTITION BY dt, geohash) AS all_poi_num FROM m
"""


def run_pois_per_geohash(spark: SparkSession, root: str) -> DataFrame:
    return pois_per_geohash(read_table(spark, root, "poi_daily"))


def same_cell_merchant_pairs(
    poi_daily: DataFrame, day: str = "20231115", rows_per_task: int | None = None
) -> DataFrame:
    """Pairs of different merchants sharing a non-null geohash on ``day`` (self-join), the
    smaller id first; crowded cells are salted so their pairs are produced by several tasks."""
    cells = (
        poi_daily.where((F.col("dt") == day) & F.col("geohash").isNotNull())
        .select("dt", "geohash", "poi_id")
        .distinct()
    )
    pairs = skew_join(
        cells, cells, ["dt", "geohash"], rows_per_task, F.col("l.poi_id") < F.col("r.poi_id")
    )
    return pairs.select(
        F.col("l.dt").alias("dt"),
        F.col("l.geohash").alias("geohash"),
        F.col("l.poi_id").alias("poi_a"),
        F.col("r.poi_id").alias("poi_b"),
    )


SAME_CELL_MERCHANT_PAIRS_SQL = """
WITH c AS (SELECT DISTINCT dt, geohash, poi_id FROM poi_daily
           WHERE dt = '20231115' AND geohash IS NOT NULL)
SELECT a.dt, a.geohash, a.poi_id AS poi_a, b.poi_id AS poi_b
FROM c a JOIN c b ON a.dt = b.dt AND a.geohash = b.geohash AND a.poi_id < b.poi_id
"""


def run_same_cell_merchant_pairs(spark: SparkSession, root: str) -> DataFrame:
    return same_cell_merchant_pairs(read_table(spark, root, "poi_daily"))
