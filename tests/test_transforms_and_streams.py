"""User map/reduce steps, approximate percentiles within their rank bound, and streaming jobs
that are stopped and restarted."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from daymart.plans.orders import city_price_percentile_approx
from daymart.operators.transforms import reduce_groups, reduce_in_parts
from daymart.plans.reviews import (
    PART_SUMMARY,
    builtin_word_count,
    merchant_review_reduce,
    merge_summaries,
    review_token_map,
    review_word_count,
    summarize_reviews,
)
from daymart.session import fresh_dir
from daymart.sources.warehouse import read_table
from daymart.streaming.entries import read_payment_event_counts, start_payment_event_counts


def test_word_count_fixture(spark):
    df = spark.createDataFrame([("a b a",), ("b\nA",), ("",), (None,), ("  \t ",)], "doctext string")
    got = {r.word: r.cnt for r in review_word_count(df).collect()}
    assert got == {"a": 2, "b": 2, "A": 1}


def test_user_steps_equal_builtin_count(spark, small_root):
    reviews = read_table(spark, small_root, "poi_reviews")
    assert sorted(review_word_count(reviews).collect()) == sorted(builtin_word_count(reviews).collect())


def test_token_positions(spark):
    df = spark.createDataFrame([(1, " x  y\r\nz\t"), (2, None), (3, "")], "review_id bigint, doctext string")
    got = sorted((r.review_id, r.pos, r.token) for r in review_token_map(df).collect())
    assert got == [(1, 1, "x"), (1, 2, "y"), (1, 3, "z")]


def test_approx_percentile_within_rank_bound(spark, small_root):
    o = read_table(spark, small_root, "order_facts")
    approx = {r.city_id: r for r in city_price_percentile_approx(o).collect()}
    prices = o.where(F.col("original_price").isNotNull()).groupBy("city_id").agg(
        F.sort_array(F.collect_list("original_price")).alias("xs")
    )
    for r in prices.collect():
        xs, n = r.xs, len(r.xs)
        for p, v in ((0.5, approx[r.city_id].p50), (0.9, approx[r.city_id].p90)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - p * n) for k in ranks) <= n / 10000 + 1


def test_payment_stream_counts_survive_restart(spark):
    work = fresh_dir(spark, "test-stream")
    log = f"{work}/log"
    t = dt.datetime(2023, 10, 1, tzinfo=dt.timezone.utc)
    schema = (
        "event_id bigint, event_time timestamp, user_id bigint, method string, paytype int, "
        "result int, amount decimal(18,2), dt string"
    )
    first = [(1, t, 1, "sendevent", 40, 1, None, "20231001"), (2, t, 1, "SendEvent", 40, 1, None, "20231001"),
             (3, t, 1, "sendevent", 31, 1, None, "20231001")]
    # The second batch resends event 1 and brings a late event of the first day.
    second = [(1, t, 1, "sendevent", 40, 1, None, "20231001"), (4, t, 2, "sendevent", 50, 1, None, "20231001"),
              (5, t, 2, "sendevent", 50, 1, None, "20231002")]
    spark.createDataFrame(first, schema).write.mode("append").parquet(log)
    start_payment_event_counts(spark, log, work).awaitTermination()
    assert {r.dt: r.events for r in read_payment_event_counts(spark, work).collect()} == {"20231001": 1}
    spark.createDataFrame(second, schema).write.mode("append").parquet(log)
    start_payment_event_counts(spark, log, work).awaitTermination()
    got = {r.dt: r.events for r in read_payment_event_counts(spark, work).collect()}
    assert got == {"20231001": 2, "20231002": 1}


def test_payment_stream_without_a_match_has_no_counts(spark):
    work = fresh_dir(spark, "test-stream")
    assert read_payment_event_counts(spark, work).collect() == []
    schema = (
        "event_id bigint, event_time timestamp, user_id bigint, method string, paytype int, "
        "result int, amount decimal(18,2), dt string"
    )
    other = [(1, None, 1, "other", 40, 1, None, "20231001")]
    spark.createDataFrame(other, schema).write.parquet(f"{work}/log")
    start_payment_event_counts(spark, f"{work}/log", work).awaitTermination()
    assert read_payment_event_counts(spark, work).collect() == []


def test_a_hot_key_is_reduced_by_several_tasks(spark):
    """One merchant has half of all reviews; the merged result equals that of a single task."""
    reviews = spark.range(20_000).select(
        F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id") % 100).alias("poi_id"),
        F.timestamp_seconds(F.col("id") * 7919 % 20_011).alias("created_at"), F.col("id").alias("review_id"),
        F.when(F.col("id") % 3 > 0, F.col("id") % 5 + 1).cast("int").alias("rating"),
        F.when(F.col("id") % 7 > 0, F.repeat(F.lit("é"), (F.col("id") % 50).cast("int"))).alias("doctext"),
    )
    rows = reviews.select("*", F.char_length("doctext").alias("length"))
    order = ["created_at", "review_id"]
    parts = reduce_in_parts(rows, ["poi_id"], order, summarize_reviews, PART_SUMMARY, 8).collect()
    hot = sorted((row["part"], row["first_at"], row["reviews"]) for row in parts if row["poi_id"] == 7)
    assert len(hot) > 2 and [x[1] for x in hot] == sorted(x[1] for x in hot)
    names = [column.split()[0] for column in PART_SUMMARY.split(", ")]
    whole = lambda key, group: merge_summaries(key, iter([dict(zip(names, summarize_reviews(key, group)[0]))]))
    schema = merchant_review_reduce(reviews).schema
    alone = sorted(reduce_groups(rows, ["poi_id"], order, whole, schema).collect())
    merged = reduce_groups(spark.createDataFrame(parts), ["poi_id"], ["part"], merge_summaries, schema)
    assert sorted(merged.collect()) == alone == sorted(merchant_review_reduce(reviews).collect())
