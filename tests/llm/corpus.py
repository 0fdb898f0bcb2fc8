"""Small corpora for the tests. All texts are made up from random syllables."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {"xa": ["ka", "lo", "mi", "ru", "te"], "xb": ["schu", "ber", "gno", "ächt", "wu"]}


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(rng: random.Random, count: int, lang: str = "xa") -> list[str]:
    return ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(count)]


def odd_rows() -> list[tuple]:
    """Nulls everywhere, empty and blank texts, a text of one word, and a very long one."""
    return [
        (9001, None, None, None, None),
        (9002, "", "xa", "s1", 0),
        (9003, " \t\n\x0b\x0c\r ", "xa", "s1", 7),
        (9004, "word", None, "s2", 4),
        (None, "no id at all", "xa", None, 12),
        (9005, "again and again " * 20_000, "xb", "s1", 320_000),
        (9006, "12 34\x00 　 !?", "xa", "s2", 10),
    ]


def frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows as a ``documents`` table with a further column whose name operators also use."""
    return spark.createDataFrame(rows, SCHEMA).selectExpr("*", "doc_id as size", "text as key", "1 as n_words")


def random_rows(count: int, length: tuple[int, int] = (60, 200), seed: int = 5) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        lang = rng.choice(["xa", "xb"])
        text = " ".join(prose(rng, rng.randint(*length), lang))
        rows.append((i, text, lang, f"s{i % 4}", len(text)))
    return rows
