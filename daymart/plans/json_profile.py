"""Which fields the JSON columns hold, of which types, and how often."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymart.sources.warehouse import read_table

_TYPES = {str: "string", bool: "boolean", type(None): "null", int: "number"}


class _Members(list):
    """An object's (name, value) pairs; a name may occur twice."""


def _not_json(name: str) -> None:
    raise ValueError(f"{name} is not a JSON value")


def json_fields(text: str | None) -> set[tuple[str | None, str]]:
    """The (path, type) pairs of a JSON text.

    ``$`` is the whole value, ``.name`` a member and ``[*]`` any element of an array. A null text has the
    type ``missing``, and one that is not exactly one JSON value ``malformed``; both have no path.
    """
    if text is None:
        return {(None, "missing")}
    number = lambda digits: 0  # only the type counts, and digits may be more than a number can have
    try:
        value = json.loads(
            text, object_pairs_hook=_Members, parse_int=number, parse_float=number, parse_constant=_not_json
        )
    except ValueError:
        return {(None, "malformed")}
    found, waiting = set(), [("$", value)]
    while waiting:
        path, value = waiting.pop()
        if isinstance(value, _Members):
            found.add((path, "object"))
            waiting += ((f"{path}.{name}", inner) for name, inner in value)
        elif isinstance(value, list):
            found.add((path, "array"))
            waiting += ((f"{path}[*]", inner) for inner in value)
        else:
            found.add((path, _TYPES[type(value)]))
    return found


def field_profile(texts: DataFrame, source: str) -> DataFrame:
    """``source, path, type, texts`` for the texts in column ``text``, one for each ``id``.

    Rows that repeat an id are copies and count once. Only ids and fields are shuffled, never texts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (key, path if path is None else path.encode("utf-8", "replace").decode(), kind)
                for key, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist())
                for path, kind in json_fields(text)
            ]
            columns = zip(*rows) if rows else ([], [], [])
            yield pa.record_batch(
                [pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.string(), pa.string()))], ["id", "path", "type"]
            )

    found = texts.select("id", "text").mapInArrow(run, "id bigint, path string, type string")
    counts = found.distinct().groupBy("path", "type").agg(F.count("*").alias("texts"))
    return counts.select(F.lit(source).alias("source"), "path", "type", "texts")


def run_json_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """The fields of the entry log's details and of the merchants' attributes."""
    parts = [
        field_profile(read_table(spark, root, source).select(F.col(key).alias("id"), F.col(text).alias("text")), source)
        for source, key, text in (("entry_events", "log_id", "entry_detail"), ("poi_ext_info", "ext_id", "content"))
    ]
    return parts[0].unionByName(parts[1])
