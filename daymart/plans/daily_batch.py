"""The scheduled daily run: load one day, clean up, rebuild marts and write the day's reports.

Every step overwrites only the partitions of its day (or the state partitions its orders touch),
so any step can run again safely. A finished step leaves a marker under ``<base>/_runs/<day>``;
running the same day again after a failure resumes at the first step without a marker.

Layout under ``base`` (a folder on shared storage that stays the same from day to day):

* ``orders``        - received order rows, partitioned by dt
* ``user_daily``    - per-user daily order mart, partitioned by dt
* ``reports/<name>``- daily reports, partitioned by dt

The latest state of every order is a catalog table named for ``base`` (see ``state_table``).
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from daymart.plans.entries import organic_entry_counts
from daymart.plans.joins import city_daily_order_report
from daymart.plans.merchants import merchant_first_signing
from daymart.plans.order_state import merge_into_state
from daymart.plans.orders import merchant_order_totals
from daymart.plans.payments import payment_method_daily_summary
from daymart.plans.tables import read_user_daily_mart, write_user_daily_mart
from daymart.session import fresh_dir
from daymart.sources.partitioned import write_partitioned
from daymart.sources.warehouse import read_table

STEPS = (
    "load_orders",
    "merge_order_state",
    "user_daily_mart",
    "merchant_order_totals",
    "city_daily_orders",
    "organic_entries",
    "payment_summary",
    "first_signings",
    "order_count_check",
)


def state_table(base: str) -> str:
    """The catalog table with the latest state of every order that runs into ``base`` received."""
    return f"order_state_{hashlib.sha256(base.encode()).hexdigest()[:12]}"


def _marker(base: str, day: str, step: str) -> str:
    return f"{base}/_runs/{day}/{step}"


def _done(spark: SparkSession, base: str, day: str, step: str) -> int | None:
    try:
        return spark.read.schema("rows bigint").json(_marker(base, day, step)).first()["rows"]
    except (AnalysisException, TypeError):
        return None


def _write_report(df: DataFrame, path: str, day: str) -> int:
    write_partitioned(df, path, rebuilt=[day])
    return df.sparkSession.read.schema(df.schema).parquet(path).where(F.col("dt") == day).count()


def backfill(spark: SparkSession, root: str, base: str, day: str) -> None:
    """Load all orders received before ``day`` and their latest state in one go.

    The daily run needs them: an order sent again on ``day`` is not a new one."""
    earlier = read_table(spark, root, "order_facts").where(F.col("dt") < day)
    write_partitioned(earlier, f"{base}/orders")
    merge_into_state(spark, state_table(base), earlier)


def order_count_check(mart: DataFrame, upstream: DataFrame) -> DataFrame:
    """Per day, orders in the mart built here beside those that the upstream mart reports."""
    sides = [
        side.groupBy("dt").agg(F.sum("ord_num").alias(name))
        for side, name in ((mart, "orders"), (upstream.distinct(), "upstream_orders"))
    ]
    return sides[0].join(sides[1], "dt", "full")


def daily_batch(
    spark: SparkSession,
    root: str,
    base: str,
    day: str,
    fail_after: str | None = None,
) -> DataFrame:
    """Run (or resume) the day ``day`` over the warehouse at ``root`` into ``base``.

    Returns one row per step: step, dt, status ('ran' or 'skipped') and rows it wrote.
    ``fail_after`` stops the run with an error after that step (to exercise resuming).
    """
    orders_src = read_table(spark, root, "order_facts")
    day_rows = orders_src.where(F.col("dt") == day)
    orders_path = f"{base}/orders"

    def load_orders() -> int:
        day_rows.drop("dt").write.mode("overwrite").parquet(f"{orders_path}/dt={day}")
        return spark.read.parquet(f"{orders_path}/dt={day}").count()

    def received() -> DataFrame:
        return spark.read.schema(orders_src.schema).parquet(orders_path).select(*orders_src.columns)

    def merge_state() -> int:
        rows = received().where(F.col("dt") == day)
        merge_into_state(spark, state_table(base), rows)
        return rows.select("order_id").distinct().count()

    def user_mart() -> int:
        write_user_daily_mart(received().where(F.col("dt") <= day), f"{base}/user_daily", [day])
        return spark.read.parquet(f"{base}/user_daily").where(F.col("dt") == day).count()

    def report(name: str, build: Callable[[], DataFrame]) -> Callable[[], int]:
        return lambda: _write_report(build(), f"{base}/reports/{name}", day)

    steps: dict[str, Callable[[], int]] = {
        "load_orders": load_orders,
        "merge_order_state": merge_state,
        "user_daily_mart": user_mart,
        "merchant_order_totals": report(
            "merchant_order_totals",
            lambda: merchant_order_totals(received().where(F.col("dt") == day)),
        ),
        "city_daily_orders": report(
            "city_daily_orders",
            lambda: city_daily_order_report(
                received().where(F.col("dt") <= day), read_table(spark, root, "city_dim")
            ).where(F.col("dt") == day),
        ),
        "organic_entries": report(
            "organic_entries",
            lambda: organic_entry_counts(read_table(spark, root, "entry_events"), day, day),
        ),
        "payment_summary": report(
            "payment_summary",
            lambda: payment_method_daily_summary(
                read_table(spark, root, "pay_risk_events").where(F.col("dt") == day)
            ),
        ),
        "first_signings": report(
            "first_signings",
            lambda: merchant_first_signing(
                read_table(spark, root, "poi_daily").where(F.col("dt") == day)
            ),
        ),
        "order_count_check": report(
            "order_count_check",
            lambda: order_count_check(
                read_user_daily_mart(spark, f"{base}/user_daily").where(F.col("dt") == day),
                read_table(spark, root, "user_daily_orders").where(F.col("dt") == day),
            ),
        ),
    }
    results = []
    for step in STEPS:
        rows = _done(spark, base, day, step)
        if rows is not None:
            results.append((step, day, "skipped", rows))
        else:
            rows = steps[step]()
            spark.createDataFrame([(rows,)], "rows bigint").coalesce(1).write.mode(
                "overwrite"
            ).json(_marker(base, day, step))
            results.append((step, day, "ran", rows))
        if step == fail_after:
            raise RuntimeError(f"stopped after {step}")
    return spark.createDataFrame(results, "step string, dt string, status string, rows bigint")


def run_daily_batch(spark: SparkSession, root: str, day: str = "20231101") -> DataFrame:
    """Backfill the days before ``day``, run ``day`` with a failure after its third step, then run
    it again, which resumes; returns the steps of the last run."""
    base = fresh_dir(spark, "daily-batch")
    backfill(spark, root, base, day)
    try:
        daily_batch(spark, root, base, day, fail_after=STEPS[2])
    except RuntimeError:
        pass
    return daily_batch(spark, root, base, day)
