"""Snippets shared by the SQL statements that restate the reports (DuckDB dialect)."""

from __future__ import annotations

# One row per order, dated by its first day, with the largest non-null values of that day.
ORDERS_AS_PLACED = """
orders_as_placed AS (
    SELECT f.order_id, f.dt,
           max(f.poi_id) AS poi_id, max(f.city_id) AS city_id,
           max(f.original_price) AS original_price, max(f.user_id) AS user_id
    FROM order_facts f
    JOIN (SELECT order_id, min(dt) AS dt FROM order_facts GROUP BY order_id) d
      ON f.order_id = d.order_id AND f.dt = d.dt
    GROUP BY f.order_id, f.dt
)"""


def exact_mean(col: str) -> str:
    """Mean of a non-negative decimal(_, 2) column rounded half up to 6 decimals, exactly."""
    cents = f"CAST(round(sum({col}) * 100) AS HUGEINT)"
    n = f"count({col})"
    q = f"(({cents} * 20000 + {n}) // (2 * {n}))"
    return f"CAST(CAST({q} AS DECIMAL(30,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(22,6))"
