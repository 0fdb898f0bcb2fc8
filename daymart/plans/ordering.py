"""Order rankings, total orders, top-k, pages and limits over ``order_facts``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daymart.operators.ranking import Outputs, ranked, ranked_by_value
from daymart.sources.schemas import ORDER_FACTS, column_names
from daymart.sources.warehouse import read_table

ORDER_COLUMNS = column_names(ORDER_FACTS)



def by_price_desc() -> list[Column]:
    """Highest price first; ties broken by key columns so only identical copies stay tied."""
    return [
        F.col("original_price").desc_nulls_last(),
        F.col("order_id").asc(),
        F.col("dt").asc(),
        F.col("order_status").asc(),
    ]


def by_submitted_desc() -> list[Column]:
    """Newest submission first, with the same tie-break."""
    return [
        F.col("submitted_at").desc_nulls_last(),
        F.col("order_id").asc(),
        F.col("dt").asc(),
        F.col("order_status").asc(),
    ]


def order_row_number(order_facts: DataFrame) -> DataFrame:
    """Each merchant's rows numbered from newest to oldest, without repeats (a merchant with a
    large share of the rows is numbered by many tasks)."""
    out = ranked(order_facts, ["poi_id"], by_submitted_desc(), Outputs(row_number="row_num"))
    return out.select("poi_id", "row_num", "order_id", "submitted_at", "dt", "order_status")


ORDER_ROW_NUMBER_SQL = """
SELECT poi_id, row_number() OVER (PARTITION BY poi_id ORDER BY submitted_at DESC NULLS LAST,
                                  order_id, dt, order_status) AS row_num,
       order_id, submitted_at, dt, order_status
FROM order_facts
"""


def run_order_row_number(spark: SparkSession, root: str) -> DataFrame:
    return order_row_number(read_table(spark, root, "order_facts"))


def order_price_ntile(order_facts: DataFrame) -> DataFrame:
    """Each day's rows, highest price first, cut into four numbered groups."""
    order = [
        F.col("original_price").desc_nulls_last(),
        F.col("order_id").asc(),
        F.col("order_status").asc(),
    ]
    out = ranked(order_facts, ["dt"], order, Outputs(ntile=("tile", 4)))
    return out.select("order_id", "dt", "order_status", "city_id", "original_price", "tile")


ORDER_PRICE_NTILE_SQL = """
SELECT order_id, dt, order_status, city_id, original_price,
       CAST(ntile(4) OVER (PARTITION BY dt ORDER BY original_price DESC NULLS LAST, order_id,
                           order_status) AS INTEGER) AS tile
FROM order_facts
"""


def run_order_price_ntile(spark: SparkSession, root: str) -> DataFrame:
    return order_price_ntile(read_table(spark, root, "order_facts"))


def order_price_cume_dist(order_facts: DataFrame) -> DataFrame:
    """Share of rows priced at or below each row's price, per day and per day and city."""
    price, order = "original_price", F.col("original_price").asc_nulls_first()
    day = ranked_by_value(order_facts, ["dt"], price, order, Outputs(cume_dist="cd_day"))
    out = ranked_by_value(day, ["dt", "city_id"], price, order, Outputs(cume_dist="cd_city"))
    return out.select(
        "order_id", "dt", "order_status", "city_id", "original_price", "cd_day", "cd_city"
    )


ORDER_PRICE_CUME_DIST_SQL = """
SELECT order_id, dt, order_status, city_id, original_price,
       cume_dist() OVER (PARTITION BY dt ORDER BY original_price NULLS FIRST) AS cd_day,
       cume_dist() OVER (PARTITION BY dt, city_id ORDER BY original_price NULLS FIRST) AS cd_city
FROM order_facts
"""


def run_order_price_cume_dist(spark: SparkSession, root: str) -> DataFrame:
    return order_price_cume_dist(read_table(spark, root, "order_facts"))


def order_price_percent_rank(order_facts: DataFrame) -> DataFrame:
    """(rank - 1) / (rows - 1) of each row's price within its day, nulls first."""
    out = ranked_by_value(
        order_facts,
        ["dt"],
        "original_price",
        F.col("original_price").asc_nulls_first(),
        Outputs(percent_rank="pct_rank"),
    )
    return out.select("order_id", "dt", "order_status", "city_id", "original_price", "pct_rank")


ORDER_PRICE_PERCENT_RANK_SQL = """
SELECT order_id, dt, order_status, city_id, original_price,
       percent_rank() OVER (PARTITION BY dt ORDER BY original_price NULLS FIRST) AS pct_rank
FROM order_facts
"""


def run_order_price_percent_rank(spark: SparkSession, root: str) -> DataFrame:
    return order_price_percent_rank(read_table(spark, root, "order_facts"))


def top_priced_orders(order_facts: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` highest-priced rows with their positions.

    ``orderBy().limit()`` plans as a per-partition top-n merged into one (TakeOrderedAndProject);
    only the ``n`` survivors are numbered.
    """
    top = order_facts.orderBy(*by_price_desc()).limit(n)
    pos = F.row_number().over(Window.orderBy(*by_price_desc())).cast("long")
    return top.select(pos.alias("pos"), *ORDER_COLUMNS)


TOP_PRICED_ORDERS_SQL = """
SELECT row_number() OVER (ORDER BY original_price DESC NULLS LAST, order_id, dt, order_status)
           AS pos, *
FROM order_facts
ORDER BY original_price DESC NULLS LAST, order_id, dt, order_status
LIMIT 100
"""


def run_top_priced_orders(spark: SparkSession, root: str) -> DataFrame:
    return top_priced_orders(read_table(spark, root, "order_facts"))


def order_page(
    order_facts: DataFrame, page: int = 3, size: int = 50, max_top_rows: int = 100_000
) -> DataFrame:
    """Rows (page - 1) * size + 1 .. page * size of the order by newest submission.

    Shallow pages use a top-n (``offset`` + ``limit``); deep pages number all rows with the
    range-split ranking and keep the page, so no task buffers page * size rows.
    """
    first = (page - 1) * size + 1
    if page * size <= max_top_rows:
        rows = order_facts.orderBy(*by_submitted_desc()).offset(first - 1).limit(size)
        num = (F.row_number().over(Window.orderBy(*by_submitted_desc())) + (first - 1)).cast("long")
        return rows.select(num.alias("row_num"), *ORDER_COLUMNS)
    numbered = ranked(order_facts, [], by_submitted_desc(), Outputs(row_number="row_num"))
    return numbered.where(F.col("row_num").between(first, page * size)).select(
        "row_num", *ORDER_COLUMNS
    )


ORDER_PAGE_SQL = """
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY submitted_at DESC NULLS LAST, order_id, dt, order_status)
               AS row_num, *
    FROM order_facts
) WHERE row_num BETWEEN 101 AND 150
"""


def run_order_page(spark: SparkSession, root: str) -> DataFrame:
    return order_page(read_table(spark, root, "order_facts"))


def orders_any_n(order_facts: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` stored rows (LIMIT without an order stops reading early)."""
    return order_facts.limit(n)


def run_orders_any_n(spark: SparkSession, root: str) -> DataFrame:
    return orders_any_n(read_table(spark, root, "order_facts"))
