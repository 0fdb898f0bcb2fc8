"""Reducing repeated and resent rows.

Orders are loaded more than once: exact copies, and resends in a later day partition carrying a
final status. Reports that count orders (rather than stored rows) first reduce ``order_facts``
to one row per ``order_id``. The reduction is a single hash aggregate keyed by ``order_id``, so it
combines map-side and shuffles once on a key that is close to unique (no skew).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _largest_on_first_day(col: str) -> Column:
    """Largest non-null value of ``col`` among the rows with the smallest ``dt``.

    ``min_by`` over the ordering key (dt, value is null, -value) picks the first day, then a
    non-null value before a null one, then the largest value; it merges partially like ``min``.
    """
    c = F.col(col)
    return F.min_by(c, F.struct(F.col("dt"), c.isNull(), -c))


def orders_as_placed(
    order_facts: DataFrame,
    columns: Sequence[str] = ("poi_id", "city_id", "original_price", "user_id"),
) -> DataFrame:
    """One row per order: dated by its first ``dt``, with the largest non-null value of each of
    ``columns`` among the rows of that day.

    Columns: order_id, dt, and each of ``columns``.
    """
    aggs = [F.min("dt").alias("dt")] + [_largest_on_first_day(c).alias(c) for c in columns]
    return order_facts.groupBy("order_id").agg(*aggs)


def orders_dated_between(
    order_facts: DataFrame,
    first_day: str,
    last_day: str,
    columns: Sequence[str] = ("poi_id", "city_id", "original_price", "user_id"),
) -> DataFrame:
    """``orders_as_placed`` restricted to orders whose first day lies in [first_day, last_day].

    Such an order has rows in the period and none before it, and its values come from rows in
    the period. So only the period's rows are reduced, after an anti-join with the ids of orders
    seen before ``first_day`` - a scan of the ``order_id`` column alone - instead of reducing the
    whole history with every value column.
    """
    dt = F.col("dt")
    earlier = order_facts.where(dt < first_day).select("order_id")
    period = order_facts.where(dt.between(first_day, last_day))
    return orders_as_placed(period.join(earlier, "order_id", "left_anti"), columns)
