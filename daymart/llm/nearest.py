"""Exact top-k search by inner product, joining vectors over the Voronoi cells of pivots.

Every vector belongs to its nearest pivot. A short summary of each cell bounds the scores that its
members can reach, so a member travels only to those groups of queries for which it may matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daymart.llm.texts import written

SCALE = 256
PIVOTS = 128
QUERIES_PER_GROUP = 2000
ROWS_PER_TASK = 20_000


def whole_vectors(table: DataFrame, vector: str = "embedding") -> DataFrame:
    """``vec_id`` and ``vector``: every component x as floor(256 * x).

    Vectors that are null or hold a null or non-finite component are left out, as are null ids. A
    component whose whole number does not fit 64 bits is an error.
    """
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    # Floor alone would quietly cut what does not fit.
    too_large = F.raise_error(F.lit("a vector component does not fit 64 bits")).cast("long")
    scaled = lambda x: F.when(F.abs(x) >= 2.0**63 / SCALE, too_large).otherwise(F.floor(x.cast("double") * SCALE))
    kept = table.where(F.col(vector).isNotNull() & F.col("vec_id").isNotNull() & ~F.exists(vector, odd))
    return kept.select(F.col("vec_id").cast("long"), F.transform(vector, scaled).alias("vector"))


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of numbers; short vectors are filled up with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def assign_cells(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add each vector's nearest pivot (``cell``) and the distance to it."""
    shared = vectors.sparkSession.sparkContext.broadcast(pivots)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres = shared.value
        for batch in batches:
            rows = matrix(batch.column("vector"), centres.shape[1])
            squares = (rows**2).sum(1)[:, None] - 2 * rows @ centres.T + (centres**2).sum(1)
            cell = squares.argmin(1)
            distance = np.sqrt(((rows - centres[cell]) ** 2).sum(1))
            columns = [*batch.columns, pa.array(cell.astype(np.int32)), pa.array(distance)]
            yield pa.record_batch(columns, ["vec_id", "vector", "cell", "distance"])

    return vectors.mapInArrow(run, "vec_id long, vector array<long>, cell int, distance double")


def needed_members(queries: DataFrame, pivots: np.ndarray, summary: pa.Table, k: int) -> DataFrame:
    """For each group of queries and cell, how far from its pivot a member must be to matter.

    ``summary`` holds the distances of each cell's k + 1 innermost members. A member at distance d
    scores at least q.p - |q| d and at most q.p + |q| d. The k + 1 best of the lower bounds (one may
    be the query itself) give a score that every answer reaches; members whose upper bound is lower
    stay at home.
    """
    cells, inner = summary["cell"].to_numpy(), summary["distance"].to_numpy()
    shared = queries.sparkSession.sparkContext.broadcast((pivots, cells, inner))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres, cells, inner = shared.value
        present = np.unique(cells)
        for batch in batches:
            rows = matrix(batch.column("vector"), centres.shape[1])
            length = np.maximum(np.sqrt((rows**2).sum(1)), 1e-9)[:, None]
            products = rows @ centres.T
            lower = products[:, cells] - length * inner
            reached = np.full((len(rows), 1), -np.inf)
            if len(cells) > k:
                reached = np.partition(lower, len(cells) - k - 1, 1)[:, len(cells) - k - 1][:, None]
            least = (reached - products[:, present]) / length - 1e-6 * (1 + length)
            groups = batch.column("part").to_numpy()
            for group in np.unique(groups):
                yield pa.record_batch(
                    [
                        pa.array(np.full(len(present), group)),
                        pa.array(present),
                        pa.array(least[groups == group].min(0)),
                    ],
                    ["part", "cell", "least"],
                )

    found = queries.select("vector", "part").mapInArrow(run, "part int, cell int, least double")
    return found.groupBy("part", "cell").agg(F.min("least").alias("least"))


def best_scores(
    queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query number, row id and score of each query's k best rows other than itself."""
    _, single = np.unique(ids, return_index=True)
    rows, ids = rows[single], ids[single]
    largest = np.abs(queries).max(initial=1) * np.abs(rows).max(initial=1) * max(1, queries.shape[1])
    # Floats are fastest, and exact below 2**53. Python's integers have no limit.
    kind = float if largest < 2**53 else np.int64 if largest < 2**63 else object
    whole = (lambda x: np.frompyfunc(int, 1, 1)(x)) if kind is object else (lambda x: x.astype(kind))
    rows, out = whole(rows).T, []
    for start in range(0, len(queries), 256):
        scores = whole(queries[start : start + 256]) @ rows
        other = query_ids[start : start + 256, None] != ids
        lowest = np.iinfo(np.int64).min if kind is np.int64 else -np.inf
        scores[~other] = lowest
        bar = np.partition(scores, -k, 1)[:, -k][:, None] if scores.shape[1] > k else lowest
        query, row = np.nonzero((scores >= bar) & other)
        _, place = np.unique(-scores[query, row], return_inverse=True)
        order = np.lexsort((ids[row], place, query))
        query, row = query[order], row[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        out.append((query[rank < k] + start, ids[row[rank < k]], scores[query, row][rank < k].astype(np.int64)))
    return tuple(np.concatenate(x) for x in zip(*out))


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The k highest inner products of each query with all other vectors.

    ``vectors`` as from ``whole_vectors``; ``is_query`` is a condition on ``vec_id``. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; equal scores go to the smaller
    ``vec_id``, and a query gets fewer rows if there are fewer vectors. Rows that repeat a ``vec_id``
    count as one, with the smallest of their vectors. Missing components of shorter vectors count as 0.
    Scores are exact for components of any size; one among the best that does not fit 64 bits is an error.
    """
    schema = "query_id long, rank int, vec_id long, score long"
    # Copies would count as several answers in the score that every answer reaches.
    vectors = written(vectors.groupBy("vec_id").agg(F.min("vector").alias("vector")), "vectors")
    n_rows, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not n_rows:
        return vectors.sparkSession.createDataFrame([], schema)
    width = max(1, width)
    seeds = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).select("vector").toArrow()
    pivots = matrix(seeds["vector"].combine_chunks(), width)
    assigned = written(assign_cells(vectors, pivots), "vector-cells")

    inner = Window.partitionBy("cell").orderBy("distance")
    summary = assigned.select("cell", "distance", F.row_number().over(inner).alias("n")).where(F.col("n") <= k + 1)
    queries = assigned.where(is_query)
    # Queries of neighbouring cells share a group, and a cell with many queries fills several.
    sizes = dict(queries.groupBy("cell").count().collect())
    if not sizes:
        return vectors.sparkSession.createDataFrame([], schema)
    order = sorted(sizes, key=lambda cell: ((pivots[cell] * pivots[0]).sum(), cell))
    before = np.concatenate([[0], np.cumsum([sizes[cell] for cell in order])]).tolist()
    spans = F.create_map(
        *(F.lit(x) for i, cell in enumerate(order) for x in (cell, float(before[i]))))
    counts = F.create_map(*(F.lit(x) for cell in order for x in (cell, float(sizes[cell]))))
    spread = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) / float(1 << 20)
    place = spans[F.col("cell")] + spread * counts[F.col("cell")]
    queries = queries.withColumn("part", F.floor(place / QUERIES_PER_GROUP).cast("int"))
    need = needed_members(queries, pivots, summary.select("cell", "distance").toArrow(), k)

    slices = max(1, -(-n_rows // ROWS_PER_TASK))
    slice_of = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(slices)).cast("int").alias("slice")
    members = (
        assigned.join(need, "cell")
        .where("distance >= least")
        .select("part", slice_of, "vec_id", "vector")
    )
    every_slice = F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice")
    # Both sides come from one table, so the queries' columns get names of their own.
    asked = queries.select("part", every_slice, F.col("vec_id").alias("query_id"), F.col("vector").alias("query"))

    def solve(questions: pa.Table, rows: pa.Table) -> pa.Table:
        columns = [np.empty(0, np.int64)] * 3
        if len(questions) and len(rows):
            asked_ids = questions["query_id"].to_numpy()
            at, ids, scores = best_scores(
                matrix(questions["query"].combine_chunks(), width), asked_ids,
                matrix(rows["vector"].combine_chunks(), width), rows["vec_id"].to_numpy(), k,
            )
            columns = [asked_ids[at], ids, scores]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    local = (
        asked.groupBy("part", "slice")
        .cogroup(members.groupBy("part", "slice"))
        .applyInArrow(solve, "query_id long, vec_id long, score long")
        .distinct()
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = local.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def run_top_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all vectors."""
    table = spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet")
    return top_k(whole_vectors(table), F.col("vec_id") % 50 == 0, 5)
