"""Clustering vectors around centroids, in whole numbers throughout, so that reruns agree exactly.

For each pair of centroids, the plane halfway between them tells which one is nearer: the sign of one
linear function of the vector. These functions are worked out once a round. A vector then needs one
sign test for each centroid but the first: the loser of a test is out, and the winner meets the next.
"""

from __future__ import annotations

import decimal
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daymart.llm.texts import written

SCALE = 256
WIDTH = 64
CENTROIDS = 40
ROUNDS = 5


def fits_doubles(rows: np.ndarray) -> bool:
    """Whether doubles hold all products and sums of such rows exactly. If not, Python's integers do."""
    return np.abs(rows).max(initial=0) < (2**51 / rows.shape[1]) ** 0.5


def usable(vector: Column, width: int) -> Column:
    """Whether a vector has ``width`` components, all of them finite numbers."""
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vector.isNotNull() & (F.size(vector) == width) & ~F.exists(vector, odd)


def whole_rows(vectors: pa.Array, width: int) -> np.ndarray:
    """One row of whole numbers floor(256 * x) for each vector."""
    rows = np.floor(vectors.flatten().to_numpy().astype(float) * SCALE).reshape(-1, width)
    return rows if fits_doubles(rows) else integers(rows)


def integers(numbers: np.ndarray) -> np.ndarray:
    """The same whole numbers as Python integers, which have no largest value."""
    return np.frompyfunc(int, 1, 1)(numbers)


class Bisectors:
    """The planes between all pairs of centroids (rows of Python integers)."""

    def __init__(self, centroids: np.ndarray) -> None:
        squares = (centroids**2).sum(1)
        self.centroids = centroids
        self.normals = 2 * (centroids[None, :] - centroids[:, None])
        self.thresholds = squares[None, :] - squares[:, None]
        if fits_doubles(centroids):
            self.centroids, self.normals, self.thresholds = (
                x.astype(float) for x in (centroids, self.normals, self.thresholds)
            )

    def nearest(self, rows: np.ndarray) -> np.ndarray:
        """The number of each row's nearest centroid, the smaller one where two are as near."""
        if rows.dtype == object or self.centroids.dtype == object:
            rows = integers(rows)
        best = np.zeros(len(rows), int)
        for rival in range(1, len(self.centroids)):
            side = (rows * self.normals[best, rival]).sum(1) - self.thresholds[best, rival]
            best[side > 0] = rival
        return best

    def distances(self, rows: np.ndarray, nearest: np.ndarray) -> np.ndarray:
        """Squared distances to the given centroids."""
        if rows.dtype == object or self.centroids.dtype == object:
            rows = integers(rows)
        return ((rows - self.centroids[nearest]) ** 2).sum(1)


def first_centroids(table: DataFrame, vector: str, count: int, seed: int) -> np.ndarray:
    """The vectors with the smallest SHA-256 of ``seed:vec_id``; null ids come last."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = table.orderBy(order.asc_nulls_last(), vector).limit(count).select(vector).toArrow()
    width = len(rows[vector][0]) if len(rows) else 0
    return integers(whole_rows(rows[vector].combine_chunks(), max(1, width)))


def moved(table: DataFrame, vector: str, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the floor of its vectors' mean; one without vectors stays."""
    count, width = centroids.shape
    shared = table.sparkSession.sparkContext.broadcast(Bisectors(centroids))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, sums = np.zeros(count, np.int64), np.zeros((count, width), object)
        for batch in batches:
            rows = whole_rows(batch.column(0), width)
            nearest = shared.value.nearest(rows)
            sizes += np.bincount(nearest, minlength=count)
            for cluster in np.unique(nearest):
                sums[cluster] += integers(rows[nearest == cluster].sum(0))
        used = np.flatnonzero(sizes)
        cells = [np.repeat(used, width), np.tile(np.arange(width), len(used)), np.repeat(sizes[used], width)]
        totals = pa.array(map(decimal.Decimal, sums[used].reshape(-1)), pa.decimal128(38, 0))
        yield pa.record_batch([*map(pa.array, cells), totals], ["cluster", "place", "size", "total"])

    parts = table.select(vector).mapInArrow(run, "cluster long, place long, size long, total decimal(38,0)")
    out = centroids.copy()
    for row in parts.groupBy("cluster", "place").agg(F.sum("size").alias("size"), F.sum("total").alias("total")).collect():
        out[row["cluster"], row["place"]] = int(row["total"]) // row["size"]
    return out


def assigned(table: DataFrame, vector: str, centroids: np.ndarray) -> DataFrame:
    """``vec_id``, ``cluster`` and ``distance`` (squared) of every vector."""
    shared = table.sparkSession.sparkContext.broadcast(Bisectors(centroids))
    width = centroids.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = whole_rows(batch.column(vector), width)
            nearest = shared.value.nearest(rows)
            distance = pa.array(integers(shared.value.distances(rows, nearest)), pa.int64())
            yield pa.record_batch(
                [batch.column("vec_id"), pa.array(nearest, pa.int32()), distance], ["vec_id", "cluster", "distance"]
            )

    return table.select("vec_id", vector).mapInArrow(run, "vec_id long, cluster int, distance long")


def cluster(
    table: DataFrame, vector: str = "embedding", width: int = WIDTH,
    count: int = CENTROIDS, rounds: int = ROUNDS, seed: int = 2,
) -> DataFrame:
    """Cluster the vectors of ``table`` (``vec_id`` and a column of numbers) around ``count`` centroids.

    Components x count as floor(256 * x). Vectors that are null, of another width, or hold a null or
    non-finite component are left out. Fewer vectors than centroids give one centroid for each vector,
    and an empty table gives no rows. Every row counts, repeated ones too. Returns ``vec_id``,
    ``cluster``, ``distance`` (squared, to the last centroid), the distances' sums over the cluster
    (``cluster_inertia``) and over all vectors (``inertia``), and ``centroid_sha256``, the digest of the
    last centroid's components. A distance or sum beyond 64 bits is an error, never a wrong number.
    """
    spark = table.sparkSession
    table = table.where(usable(F.col(vector), width)).select(F.col("vec_id").cast("long"), vector)
    centroids = first_centroids(table, vector, count, seed)
    if not len(centroids):
        return spark.createDataFrame(
            [], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
        )
    for _ in range(rounds):
        centroids = moved(table, vector, centroids)
    found = written(assigned(table, vector, centroids), "clusters")
    sums = found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()
    inertia = sum(int(row["total"]) for row in sums)
    digest = lambda row: hashlib.sha256(",".join(map(str, row)).encode()).hexdigest()
    clusters = [(row["cluster"], int(row["total"]), inertia, digest(centroids[row["cluster"]])) for row in sums]
    totals = spark.createDataFrame(
        clusters, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    )
    return found.join(F.broadcast(totals), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def run_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Forty clusters of the ``embeddings`` vectors."""
    return cluster(spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet"))
