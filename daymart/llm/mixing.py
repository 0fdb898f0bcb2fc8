"""Mixing sources to target weights along a curriculum, with DataFrame functions only.

Every source has a weight schedule over training time. Its integral says how many words the source
has given by any moment; inverted, it gives each document the moment at which it is due.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daymart.llm.texts import read_documents, written

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: How much a source's weight rises (or falls) from the start of training to its end, relative to
#: its mean, in the same order: heavy sources come early, light ones late.
SLOPES = (-0.5, 0.0, 0.5)
#: Words in the mix per word of input, and the most passes over one source.
TOTAL_SHARE = 1.5
MOST_PASSES = 2
BLOCK_ROWS = 20_000


def size_in_words(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words to take from each source: ``source, source_size, target, slope``.

    ``sizes`` holds ``source`` and ``source_size``. Sources share ``TOTAL_SHARE`` of all words by
    weight. A source stops at ``MOST_PASSES`` times its size; what it leaves goes to the others by
    weight. In the order of size per weight the sources that stop come first, so one running sum
    finds the level at which the rest are served. One row per source is all that is held.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    cycle = lambda values: F.element_at(F.array(*map(F.lit, values)), (F.col("place") % len(values)) + 1)
    sources = (
        sizes.withColumn("place", (F.row_number().over(by_name) - 1).cast("int"))
        .withColumn("weight", cycle(WEIGHTS))
        .withColumn("slope", cycle(SLOPES))
        .withColumn("cap", MOST_PASSES * F.col("source_size"))
    )
    order = Window.orderBy(F.col("cap") / F.col("weight"), "place")
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    filled = F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1))
    total = TOTAL_SHARE * F.sum("source_size").over(everything)
    level = (total - F.coalesce(filled, F.lit(0))) / F.sum("weight").over(onward)
    open_level = F.when(level * F.col("weight") <= F.col("cap"), level)
    return (
        sources.withColumn("open_level", open_level)
        .withColumn("level", F.first("open_level", ignorenulls=True).over(everything))
        .withColumn("target", F.least(F.col("cap").cast("double"), F.col("level") * F.col("weight")))
        .select("source", "source_size", "target", "slope")
    )


def due(share: Column, slope: Column) -> Column:
    """The moment (0 to 1) by which a source has given ``share`` of its words.

    Its weight at moment t is 1 + slope * (2t - 1), so it has given t + slope * (t*t - t) by then.
    """
    return 2 * share / (1 - slope + F.sqrt((1 - slope) * (1 - slope) + 4 * slope * share))


def plan_mix(docs: DataFrame, n_rows: int, sources: DataFrame) -> DataFrame:
    """Add to every row with ``doc_id``, ``source`` and ``size`` what the mix takes of it.

    Adds ``mix``: a struct of ``source_size``, ``target``, ``first`` and ``second`` (words taken in
    the first and second pass over the source) and their ``first_due`` and ``second_due``.

    The documents of a source stand in a row in the order of a hash of their id, so that any stretch
    of it is a fair sample, and the mix takes the row's first ``target`` words, starting over when it
    ends. Places are running sums: within blocks of about ``BLOCK_ROWS`` rows, on top of the
    sums of the blocks before.
    """
    blocks = max(1, n_rows // BLOCK_ROWS)
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    docs = docs.withColumn("mix_place", place).withColumn(
        "mix_block", F.floor(F.col("mix_place") * F.lit(blocks) / float(1 << 30)).cast("int")
    )
    sums = docs.groupBy("source", "mix_block").agg(F.sum("size").alias("block_size"))
    earlier = Window.partitionBy("source").orderBy("mix_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.withColumn("offset", F.coalesce(F.sum("block_size").over(earlier), F.lit(0)))
    offsets = offsets.join(sources, offsets["source"].eqNullSafe(sources["source"])).select(
        offsets["source"].alias("mix_source"),
        F.col("mix_block").alias("of_block"),
        "offset", "source_size", "target", "slope",
    )
    inside = Window.partitionBy("source", "mix_block").orderBy("mix_place", "doc_id", "size")
    running = F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = docs.withColumn("mix_before", running - F.col("size")).join(
        offsets,
        F.col("source").eqNullSafe(F.col("mix_source")) & (F.col("mix_block") == F.col("of_block")),
    )
    start, goal = F.col("offset") + F.col("mix_before"), F.round("target").cast("long")
    taken = lambda begin: F.greatest(F.lit(0), F.least(F.col("size"), goal - begin))
    moment = lambda begin: F.when(taken(begin) > 0, due(begin / goal, F.col("slope")))
    again = start + F.col("source_size")
    mix = F.struct(
        "source_size", "target",
        taken(start).alias("first"), taken(again).alias("second"),
        moment(start).alias("first_due"), moment(again).alias("second_due"),
    )
    return placed.withColumn("mix", mix).drop(
        "mix_place", "mix_block", "mix_before", "mix_source", "of_block", "offset", "source_size", "target", "slope"
    )


def _sources(sized: DataFrame) -> tuple[int, DataFrame]:
    totals = written(
        sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_rows")),
        "mix-sources",
    )
    n_rows = totals.agg(F.sum("n_rows")).first()[0] or 0
    return n_rows, source_targets(totals.select("source", "source_size"))


def report_mix(docs: DataFrame) -> DataFrame:
    """What the mix takes of every document, in training order; documents it leaves out come last.

    ``doc_id, size, source_size, target, taken, due``: ``taken`` counts repeats, ``due`` is the first
    moment (0 to 1). Null texts have size 0; documents without a source form one source. Repeated rows
    are documents of their own. Texts are read once and never shuffled.
    """
    sized = written(docs.select("doc_id", "source", size_in_words().alias("size")), "mix-sizes")
    return (
        plan_mix(sized, *_sources(sized))
        .select(
            "doc_id", "size", "mix.source_size", "mix.target",
            (F.col("mix.first") + F.col("mix.second")).alias("taken"), F.col("mix.first_due").alias("due"),
        )
        .orderBy(F.col("due").asc_nulls_last(), "doc_id")
    )


def mix(docs: DataFrame) -> DataFrame:
    """The mixed corpus in training order, with the columns of ``docs``.

    A document taken twice stands there twice. The one at which a source's target is reached gives
    only the words up to it, joined by single spaces.
    """
    columns = docs.columns
    row = docs.select(F.struct(*columns).alias("row"), "doc_id", "source", size_in_words().alias("size"))
    planned = plan_mix(row, *_sources(row.select("source", "size")))
    passes = F.array(*(F.struct(F.col(f"mix.{x}").alias("words"), F.col(f"mix.{x}_due").alias("due"))
                       for x in ("first", "second")))
    rows = planned.select("row", "size", F.explode(passes).alias("part")).where("part.words > 0")
    cut = F.array_join(F.slice(F.regexp_extract_all("row.text", F.lit(f"({WORD})")), 1, F.col("part.words").cast("int")), " ")
    text = F.when(F.col("part.words") < F.col("size"), cut).otherwise(F.col("row.text"))
    return rows.orderBy("part.due", "row.doc_id").select(
        *((text if name == "text" else F.col("row")[name]).alias(name) for name in columns)
    )


def run_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents and report what is taken of each."""
    return report_mix(read_documents(spark, folder))
