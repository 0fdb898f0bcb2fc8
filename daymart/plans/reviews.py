"""Review jobs with user code: tokens per review, a per-merchant summary and a word count
through user map and reduce steps (with the built-in word count it must equal)."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymart.functions.text import split_words, words
from daymart.operators.transforms import map_rows, reduce_and_merge, reduce_groups
from daymart.sources.warehouse import read_table


def review_tokens(row: dict) -> list[tuple]:
    """User map step: one (review_id, pos, token) per token of the review text."""
    return [(row["review_id"], i, w) for i, w in enumerate(split_words(row["doctext"]), start=1)]


def review_token_map(reviews: DataFrame) -> DataFrame:
    return map_rows(
        reviews.select("review_id", "doctext"), review_tokens, "review_id bigint, pos int, token string"
    )


def run_review_token_map(spark: SparkSession, root: str) -> DataFrame:
    return review_token_map(read_table(spark, root, "poi_reviews"))


REVIEW_TOKEN_MAP_SQL = """
WITH t AS (
    SELECT review_id,
           list_filter(string_split_regex(doctext, '[ \\t\\r\\n]+'), lambda x: x <> '') AS toks
    FROM poi_reviews WHERE doctext IS NOT NULL
)
SELECT review_id, CAST(generate_subscripts(toks, 1) AS INTEGER) AS pos, unnest(toks) AS token
FROM t
"""


PART_SUMMARY = "poi_id bigint, reviews bigint, rated bigint, rating_total bigint, first_at timestamp, longest int"


def summarize_reviews(key: tuple, rows: Iterator[dict]) -> list[tuple]:
    """User reduce step: one summary row from consecutive reviews of a merchant in time order."""
    reviews = rated = rating_total = 0
    first_at = None
    longest = None
    for r in rows:
        reviews += 1
        if first_at is None:
            first_at = r["created_at"]
        if r["rating"] is not None:
            rated += 1
            rating_total += r["rating"]
        if r["length"] is not None:
            longest = max(longest or 0, r["length"])
    return [(key[0], reviews, rated, rating_total, first_at, longest)]


def merge_summaries(key: tuple, parts: Iterator[dict]) -> list[tuple]:
    """User merge step: a merchant's summary from those of its parts, in time order."""
    parts = list(parts)
    reviews, rated, total = (sum(part[x] for part in parts) for x in ("reviews", "rated", "rating_total"))
    longest = max((part["longest"] for part in parts if part["longest"] is not None), default=None)
    return [(key[0], reviews, rated, total / rated if rated else None, parts[0]["first_at"], longest)]


def merchant_review_reduce(reviews: DataFrame) -> DataFrame:
    """One summary row per merchant from its reviews in time order. Only the texts' lengths are shuffled."""
    return reduce_and_merge(
        reviews.select("poi_id", "created_at", "review_id", "rating", F.char_length("doctext").alias("length")),
        ["poi_id"],
        ["created_at", "review_id"],
        summarize_reviews,
        PART_SUMMARY,
        merge_summaries,
        "poi_id bigint, reviews bigint, rated bigint, rating_avg double, "
        "first_review_at timestamp, longest_text int",
    )


def run_merchant_review_reduce(spark: SparkSession, root: str) -> DataFrame:
    return merchant_review_reduce(read_table(spark, root, "poi_reviews"))


MERCHANT_REVIEW_REDUCE_SQL = """
SELECT poi_id, count(*) AS reviews, count(rating) AS rated, avg(rating) AS rating_avg,
       min(created_at) AS first_review_at, CAST(max(length(doctext)) AS INTEGER) AS longest_text
FROM poi_reviews GROUP BY poi_id
"""


def count_words_in_text(row: dict) -> list[tuple]:
    """User map step: (word, occurrences) for each word of one text."""
    return list(Counter(split_words(row["doctext"])).items())


def add_counts(key: tuple, rows: Iterator[dict]) -> list[tuple]:
    """User reduce step: total occurrences of one word."""
    return [(key[0], sum(r["cnt"] for r in rows))]


def review_word_count(reviews: DataFrame) -> DataFrame:
    """Word count through the user map step, a shuffle that groups and orders by word, and the
    user reduce step; the reduce step also runs map-side per batch as a combiner."""
    schema = "word string, cnt bigint"
    mapped = map_rows(
        reviews.select("doctext"), count_words_in_text, schema, ["word"], add_counts
    )
    return reduce_groups(mapped, ["word"], [], add_counts, schema)


def builtin_word_count(reviews: DataFrame) -> DataFrame:
    """The same count with built-in functions only (split, explode, group)."""
    return (
        reviews.select(F.explode(words(F.col("doctext"))).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def run_review_word_count(spark: SparkSession, root: str) -> DataFrame:
    return review_word_count(read_table(spark, root, "poi_reviews"))


REVIEW_WORD_COUNT_SQL = """
WITH t AS (
    SELECT unnest(list_filter(string_split_regex(doctext, '[ \\t\\r\\n]+'), lambda x: x <> '')) AS word
    FROM poi_reviews WHERE doctext IS NOT NULL
)
SELECT word, count(*) AS cnt FROM t GROUP BY word
"""
