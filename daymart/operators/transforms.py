"""User map and reduce steps (the MAP ... USING / REDUCE ... USING pattern) over Arrow batches.

* ``map_rows`` runs a Python callable once per input row; it may emit any number of rows.
  An optional combiner folds the map output of each batch by key before it is shuffled, as a
  map-side combine does, so a frequent key does not flood its reducer.
* ``reduce_groups`` distributes rows by key, sorts each partition by (key, order) and hands the
  reducer each key's rows as a lazy iterator in that order. Rows are streamed, never collected,
  so a key with very many rows needs no more memory than any other.
* ``reduce_and_merge`` does the same for reducers whose results can be merged: a key with very many rows
  is then reduced by several tasks.

Both exchange data with Python workers as Arrow batches (``mapInArrow``), not row by row.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

Row = dict[str, Any]
Mapper = Callable[[Row], Iterable[Sequence[Any]]]
Reducer = Callable[[tuple, Iterator[Row]], Iterable[Sequence[Any]]]


def _as_schema(schema: T.StructType | str) -> T.StructType:
    if isinstance(schema, str):
        return T.StructType.fromDDL(schema)
    return schema


def _batch(rows: list[Sequence[Any]], names: list[str], arrow_schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema=arrow_schema)


def _combine(
    rows: list[Sequence[Any]], names: list[str], key: Sequence[str], reducer: Reducer
) -> list[Sequence[Any]]:
    idx = [names.index(k) for k in key]
    keyed = sorted(rows, key=lambda r: tuple(r[i] for i in idx))
    out: list[Sequence[Any]] = []
    for k, group in itertools.groupby(keyed, key=lambda r: tuple(r[i] for i in idx)):
        out.extend(reducer(k, (dict(zip(names, r)) for r in group)))
    return out


def map_rows(
    df: DataFrame,
    mapper: Mapper,
    schema: T.StructType | str,
    combine_key: Sequence[str] = (),
    combiner: Reducer | None = None,
) -> DataFrame:
    """Apply ``mapper(row_dict)`` to every row; each returned sequence is one output row."""
    out_schema = _as_schema(schema)
    names = out_schema.names
    arrow_schema = to_arrow_schema(out_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[Sequence[Any]] = []
            for rec in batch.to_pylist():
                rows.extend(mapper(rec))
            if combiner is not None and rows:
                rows = _combine(rows, names, combine_key, combiner)
            yield _batch(rows, names, arrow_schema)

    return df.mapInArrow(run, out_schema)


def _reduced(
    laid: DataFrame, key: Sequence[str], reducer: Reducer, schema: T.StructType | str, batch_rows: int = 4096
) -> DataFrame:
    """Call ``reducer`` once for each run of rows with equal ``key`` in a partition."""
    out_schema = _as_schema(schema)
    names = out_schema.names
    arrow_schema = to_arrow_schema(out_schema)

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[Row]:
        for batch in batches:
            yield from batch.to_pylist()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[Sequence[Any]] = []
        for k, group in itertools.groupby(rows_of(batches), key=lambda r: tuple(r[c] for c in key)):
            pending.extend(reducer(k, group))
            if len(pending) >= batch_rows:
                yield _batch(pending, names, arrow_schema)
                pending = []
        if pending:
            yield _batch(pending, names, arrow_schema)

    return laid.mapInArrow(run, out_schema)


def reduce_groups(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    reducer: Reducer,
    schema: T.StructType | str,
    partitions: int | None = None,
    batch_rows: int = 4096,
) -> DataFrame:
    """Bring each key's rows together (hash shuffle on ``key``), ordered by ``order``, and call
    ``reducer(key_tuple, rows)`` once per key; each returned sequence is one output row."""
    spread = df.repartition(partitions, *key) if partitions else df.repartition(*key)
    return _reduced(spread.sortWithinPartitions(*key, *order), key, reducer, schema, batch_rows)


def reduce_in_parts(
    df: DataFrame, key: Sequence[str], order: Sequence[str], reducer: Reducer, part_schema: str,
    partitions: int | None = None,
) -> DataFrame:
    """Reduce each key's rows in consecutive parts, so that several tasks share a key with very many rows.

    Rows are dealt out by ranges of (key, order). ``reducer`` gets the rows of a key that a task holds, in
    order, and returns rows of ``part_schema``, which must begin with the key. These come back with
    ``part``, which rises in the order of the rows. Most keys have one part.
    """
    ranges = [partitions] if partitions else []
    laid = df.repartitionByRange(*ranges, *key, *order).sortWithinPartitions(*key, *order)
    numbered = laid.withColumn("part", F.spark_partition_id())
    with_part = lambda k, rows: [(*row, k[-1]) for row in reducer(k[:-1], rows)]
    return _reduced(numbered, [*key, "part"], with_part, f"{part_schema}, part int")


def reduce_and_merge(
    df: DataFrame, key: Sequence[str], order: Sequence[str], reducer: Reducer, part_schema: str,
    merger: Reducer, schema: T.StructType | str,
) -> DataFrame:
    """``reduce_in_parts``, and then ``merger(key_tuple, parts)`` once per key over its parts in order."""
    parts = reduce_in_parts(df, key, order, reducer, part_schema)
    return reduce_groups(parts, key, ["part"], merger, schema)
