"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymart.llm.texts import written


def _to_smallest(links: DataFrame, only_smaller: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest node around it.

    With ``only_smaller`` a node passes on just its smaller neighbours and itself, otherwise just its
    larger ones.
    """
    both = links if only_smaller else links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    # Here a is the node that looks around and b its neighbour.
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    around = both.join(least, "a")
    if only_smaller:
        moved = around.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b"))
        )
    else:
        moved = around.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for each node of ``links`` (a, b).

    Alternates two steps that tie larger and then smaller neighbours to the smallest node around,
    until all links are stars. The number of links never grows, and each round is written to the
    shared folder. A node with very many neighbours is only ever joined, never gathered.
    """
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = written(ordered.where("a > b").distinct(), "links")
    before = None
    while True:
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first())
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state
        links = written(_to_smallest(_to_smallest(links, False), True), "links")
