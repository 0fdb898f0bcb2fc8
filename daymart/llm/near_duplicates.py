"""Near-duplicate documents: order MinHash finds candidates, banded alignment confirms them.

A sketch keeps a text's smallest occurrence-labelled runs of five words in the order in which they
stand, so texts with the same runs in another order differ. Texts that share a sketch are compared
by aligning their runs near the diagonal.
"""

from __future__ import annotations

import bisect
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daymart.llm.components import components
from daymart.llm.texts import (
    FACTOR,
    Words,
    mixed,
    read_documents,
    signed,
    short_batches,
    slices,
    split_words,
    starts_inside,
    text_key,
    window_hashes,
    written,
)

RUN_WORDS = 5
SIMILARITY = 0.8
SKETCHES = 12
#: Groups are searched with further members while this share of the pairs compared are alike.
WORTHWHILE = 0.02
#: So many members of a group are compared with a text at a time.
MEMBERS = 16


def word_runs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of five words, and the text of each. A shorter text is one run."""
    hashes, size = words.hashes(), len(words.codes)
    values, kept = np.zeros(size, np.uint64), np.zeros(size, bool)
    inside = starts_inside(words, RUN_WORDS)
    values[: len(inside)], kept[: len(inside)] = window_hashes(hashes, RUN_WORDS), inside
    for short in range(1, RUN_WORDS):
        starts = (words.ends - words.counts)[words.counts == short]
        values[starts], kept[starts] = window_hashes(hashes, short)[starts], True
    return values[kept], words.text_of_word()[kept]


def label_occurrences(values: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Tell apart the first, second, ... time that a text holds the same run."""
    keys = values + mixed(owner.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    places = np.arange(len(keys))
    new = np.concatenate([[True], keys[order][1:] != keys[order][:-1]])[: len(keys)]
    labels = np.empty(len(keys), np.uint64)
    labels[order] = places - np.maximum.accumulate(np.where(new, places, 0))
    return mixed(values + labels * np.uint64(FACTOR))


def order_sketches(values: np.ndarray, owner: np.ndarray, n_texts: int) -> np.ndarray:
    """``SKETCHES`` numbers for each text: its two smallest labelled runs under a hash, in text order."""
    out = np.zeros((n_texts, SKETCHES), np.uint64)
    if not len(values):
        return out
    labels = label_occurrences(values, owner)
    starts = np.flatnonzero(np.diff(owner, prepend=-1))
    texts, length = owner[starts], np.diff(starts, append=len(owner))
    for i in range(SKETCHES):
        seed = np.uint64(pow(FACTOR, 2 * i + 3, 1 << 64))
        order = labels * seed
        places = []
        for _ in range(2):
            smallest = np.minimum.reduceat(order, starts)
            hits = np.flatnonzero(order == np.repeat(smallest, length))
            place = np.empty(n_texts, np.int64)
            place[owner[hits]] = hits
            places.append(place[texts])
            order[places[-1]] = np.uint64((1 << 64) - 1)
        first, second = np.minimum(*places), np.maximum(*places)
        out[texts, i] = mixed(values[first] * np.uint64(FACTOR) + values[second] + seed)
    return out


def sketch(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_runs`` and ``sketches`` of every document."""

    short_batches(docs)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values, owner = word_runs(split_words(batch.column("text")))
            n = len(batch)
            made = signed(order_sketches(values, owner, n).reshape(-1))
            lists = pa.ListArray.from_arrays(np.arange(0, n * SKETCHES + 1, SKETCHES, np.int32), made)
            counts = pa.array(np.bincount(owner, minlength=n))
            yield pa.record_batch(
                [batch.column("doc_id"), batch.column("text_key"), counts, lists],
                ["doc_id", "text_key", "n_runs", "sketches"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_key().alias("text_key"), "text").mapInArrow(
        run, f"doc_id {kind}, text_key long, n_runs long, sketches array<long>"
    )


def shared_buckets(sketched: DataFrame) -> DataFrame:
    """``text_key, bucket, low, high``: the buckets that hold several texts, with their end keys.

    Texts of one sketch and length class form a bucket. Similar texts differ in length by at most a
    fifth, so each text also stands in the next class.
    """
    length_class = F.floor(F.log("n_runs") / -math.log(SIMILARITY))
    texts = sketched.where("n_runs > 0").groupBy("text_key").agg(
        F.first("n_runs").alias("n_runs"), F.first("sketches").alias("sketches")
    )
    members = (
        texts.select("text_key", F.explode(F.array(length_class, length_class + 1)).alias("class"),
                     F.posexplode("sketches").alias("i", "value"))
        .select("text_key", F.xxhash64("class", "i", "value").alias("bucket"))
    )
    ends = members.groupBy("bucket").agg(F.min("text_key").alias("low"), F.max("text_key").alias("high"))
    return members.join(ends.where("low < high"), "bucket").select("text_key", "bucket", "low", "high")


def distinct_pairs(found: DataFrame) -> DataFrame:
    """Each pair of different texts (``text_key``, ``other``) once, as ``a`` < ``b``."""
    return (
        found.where("text_key <> other")
        .select(F.least("text_key", "other").alias("a"), F.greatest("text_key", "other").alias("b"))
        .distinct()
    )


def first_pairs(members: DataFrame) -> DataFrame:
    """Each text with the smallest and the largest key of its buckets.

    Pairs grow with the texts, not with their square.
    """
    return distinct_pairs(members.select("text_key", F.explode(F.array("low", "high")).alias("other")))


def hub_pairs(members: DataFrame, links: DataFrame, found: DataFrame) -> DataFrame:
    """Each text with its bucket's best linked text, where no chain of ``links`` joins them yet.

    Copies of one original may each be like it and unlike each other. The original then has the most
    links, whichever copies it was compared with first. ``found`` holds the components of ``links``.
    """
    degrees = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("degree"))
    # Equal degrees are told apart by the key, so that reruns agree.
    rank = F.shiftleft("degree", 32) + F.expr("text_key & 4294967295")
    linked = found.join(degrees, "node").withColumnRenamed("node", "text_key").withColumn("rank", rank)
    placed = members.join(linked, "text_key", "left").select(
        "bucket", "text_key", "rank", F.coalesce("component", "text_key").alias("class")
    )
    hubs = placed.where("rank is not null").groupBy("bucket").agg(F.max("rank").alias("rank"))
    hubs = placed.join(hubs, ["bucket", "rank"]).select("bucket", F.col("text_key").alias("other"), F.col("class").alias("hub_class"))
    return distinct_pairs(placed.join(hubs, "bucket").where("class <> hub_class"))


def open_texts(members: DataFrame, found: DataFrame) -> DataFrame:
    """``key`` and ``class`` of the texts in buckets that ``found`` does not join into one component.

    Up to three texts of a bucket have all been compared with its ends.
    """
    placed = members.join(found.withColumnRenamed("node", "text_key"), "text_key", "left").select(
        "bucket", F.col("text_key").alias("key"), F.coalesce("component", "text_key").alias("class")
    )
    several = placed.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("class").alias("least"), F.max("class").alias("most")
    ).where("size > 3 and least < most")
    return placed.join(several, "bucket", "left_semi").select("key", "class").distinct()


def placed_runs(texts: DataFrame) -> DataFrame:
    """``run``, ``key``, ``class``, ``n_runs`` and ``place`` of every labelled run of the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values, owner = word_runs(split_words(batch.column("text")))
            counts = np.bincount(owner, minlength=len(batch))
            place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
            keys = [batch.column(name).take(pa.array(owner)) for name in ("key", "class")]
            columns = [signed(label_occurrences(values, owner)), *keys, pa.array(counts[owner]), pa.array(place)]
            yield pa.record_batch(columns, ["run", "key", "class", "n_runs", "place"])

    return texts.select("key", "class", "text").mapInArrow(
        run, "run long, key long, class long, n_runs long, place long"
    )


#: Texts that are alike align in this share of their runs together.
ALIGNED = SIMILARITY / (1 + SIMILARITY)


def _first(share: float) -> Column:
    """Whether a run is among those of which a text must share one, to share ``share`` of its runs."""
    return F.col("rank") <= F.col("n_runs") - F.ceil(F.col("n_runs") * share - 1e-6) + 1


def rare_runs(texts: DataFrame) -> DataFrame:
    """The rarest runs of each text that other classes have too; ``texts`` holds ``key, class, text``.

    Put the runs of all texts in one order, rare ones first. If two texts align in m runs, the first
    of these has m - 1 others behind it in both texts. So texts that are alike share a run among the
    first few of each, near the diagonal. What many unlike texts share, such as a form's wording,
    comes last in the order and is left out here. ``rank`` is a run's place in that order.
    """
    runs = placed_runs(texts)
    # Runs of a single class come before all others and make no pairs, so they are only counted.
    shared = runs.groupBy("run").agg(
        F.count("*").alias("texts"), F.min("class").alias("least"), F.max("class").alias("most")
    ).where("least < most").select("run", "texts")
    of_text = Window.partitionBy("key")
    ranked = runs.join(shared, "run").withColumn(
        "rank",
        F.col("n_runs") - F.count("*").over(of_text) + F.row_number().over(of_text.orderBy("texts", "run")),
    )
    return ranked.where(_first(SIMILARITY)).select("run", "key", "class", "n_runs", "place", "rank")


def _can_align(ranked: DataFrame, others: DataFrame) -> DataFrame:
    """Pairs of texts of different classes that share a run of ``others`` where alike texts would."""
    others = others.select("run", *(F.col(x).alias(f"other_{x}") for x in ("key", "class", "n_runs", "place", "rank")))
    total = F.col("n_runs") + F.col("other_n_runs")
    aligned = F.ceil(total * ALIGNED - 1e-6)
    return distinct_pairs(
        ranked.join(others, "run")
        .where(F.col("class") != F.col("other_class"))
        .where(F.least("n_runs", "other_n_runs") >= F.greatest("n_runs", "other_n_runs") * SIMILARITY - 1e-6)
        .where(F.col("rank") <= F.col("n_runs") - aligned + 1)
        .where(F.col("other_rank") <= F.col("other_n_runs") - aligned + 1)
        .where(F.abs(F.col("place") - F.col("other_place")) <= total * (1 - SIMILARITY) / (1 + SIMILARITY) + 1e-6)
        .select(F.col("key").alias("text_key"), F.col("other_key").alias("other"))
    )


def in_classes(ranked: DataFrame, found: DataFrame) -> DataFrame:
    """``ranked`` with the classes that the components ``found`` give its texts now."""
    now = found.select(F.col("node").alias("key"), "component")
    return ranked.join(now, "key", "left").withColumn("class", F.coalesce("component", "class")).select(ranked.columns)


def group_pairs(ranked: DataFrame, turn: int) -> DataFrame:
    """Each text with up to ``MEMBERS`` texts of the largest class that has one of its rare runs.

    One member that is alike ties a text to its group. The members are drawn anew each ``turn``. Pairs
    grow with the runs, whatever the size of a group.
    """
    drawn = F.xxhash64("key", F.lit(turn))
    slots = ranked.groupBy("run", "class", F.pmod(drawn, F.lit(MEMBERS)).alias("slot")).agg(
        F.count("*").alias("size"), F.min_by(F.struct("key", "class", "n_runs", "place", "rank"), drawn).alias("member")
    )
    classes = slots.groupBy("run", "class").agg(F.sum("size").alias("size"), F.collect_list("member").alias("members"))
    largest = classes.groupBy("run").agg(F.max_by("members", F.struct("size", "class")).alias("members"))
    return _can_align(ranked, largest.select("run", F.explode("members").alias("member")).select("run", "member.*"))


def text_pairs(ranked: DataFrame) -> DataFrame:
    """All pairs of texts of different classes that can be alike, by their rare runs."""
    # The shorter text of a pair must align in a larger share of its runs.
    return _can_align(ranked, ranked.where(_first(2 * ALIGNED)))


def aligned_share(first: np.ndarray, second: np.ndarray) -> float:
    """Similarity of two texts: labelled runs that align in order, out of all runs of either.

    Texts as similar as ``SIMILARITY`` cannot drift apart further than the runs they may lack, so
    only matches in that band around the diagonal count.
    """
    total = len(first) + len(second)
    band = total * (1 - SIMILARITY) / (1 + SIMILARITY)
    _, i, j = np.intersect1d(first, second, assume_unique=True, return_indices=True)
    near = np.abs(i - j) <= band
    j = j[near][np.argsort(i[near])]
    aligned = len(j)
    if aligned / max(1, total - aligned) >= SIMILARITY and (np.diff(j) < 0).any():
        tails: list[int] = []
        for place in j.tolist():
            at = bisect.bisect_left(tails, place)
            tails[at : at + 1] = [place]
        aligned = len(tails)
    return aligned / max(1, total - aligned)


def confirm(pairs: DataFrame) -> DataFrame:
    """Of rows with ``a``, ``b``, ``text_a``, ``text_b``, the pairs (a, b) that align well enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(slices(batches, "text_a"), "text_b"):
            sides = []
            for name in ("text_a", "text_b"):
                values, owner = word_runs(split_words(batch.column(name)))
                ends = np.cumsum(np.bincount(owner, minlength=len(batch)))
                sides.append(np.split(label_occurrences(values, owner), ends[:-1]))
            alike = [aligned_share(x, y) >= SIMILARITY for x, y in zip(*sides)]
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def compare(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose texts are alike; ``texts`` holds ``key`` and ``text``."""
    side = lambda name: texts.select(F.col("key").alias(name), F.col("text").alias(f"text_{name}"))
    return confirm(pairs.join(side("a"), "a").join(side("b"), "b"))


def group_duplicates(docs: DataFrame) -> DataFrame:
    """The group of every document: ``doc_id``, ``text_key``, ``group_id``, ``group_size``.

    Documents belong together if their runs of five words are at least 0.8 alike, or if a chain of such
    documents links them; equal texts always do. ``group_id`` is the smallest ``doc_id`` of the group.
    Candidates are compared with the ends of their buckets first, then with the best linked texts until
    that finds no further link. Texts still apart are compared with members of the groups that have their
    rare runs, and at last with all texts of other groups that do. A document without words (null, empty or blank) is a group of its own. Each row of the input,
    repeated ones included, gives one row.
    """
    sketched = written(sketch(docs), "sketches")
    members = written(shared_buckets(sketched), "buckets")
    pairs = written(first_pairs(members), "candidates")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    texts = docs.select(text_key().alias("key"), "text").groupBy("key").agg(F.first("text").alias("text"))
    texts = written(texts.join(wanted.hint("merge"), "key", "left_semi"), "candidate-texts")
    links = written(compare(pairs, texts), "links")
    found = components(links)
    while True:
        pairs, tried = written(hub_pairs(members, links, found).join(pairs, ["a", "b"], "left_anti"), "candidates"), pairs
        more = written(compare(pairs, texts), "links")
        if more.isEmpty():
            break
        links, pairs = links.unionByName(more), pairs.unionByName(tried)
        found = components(found.toDF("a", "b").unionByName(more))
    pairs = pairs.unionByName(tried)
    left = written(texts.join(open_texts(members, found), "key"), "open-texts")
    if not left.isEmpty():
        ranked = written(rare_runs(left), "rare-runs")
        for turn in itertools.count():
            new = written(group_pairs(ranked, turn).join(pairs, ["a", "b"], "left_anti"), "candidates")
            more = written(compare(new, left), "links")
            pairs, n_links = pairs.unionByName(new), more.count()
            if n_links:
                found = components(found.toDF("a", "b").unionByName(more))
                ranked = written(in_classes(ranked, found), "rare-runs")
            if n_links <= WORTHWHILE * new.count():
                break
        pairs = written(text_pairs(ranked).join(pairs, ["a", "b"], "left_anti"), "candidates")
        found = components(found.toDF("a", "b").unionByName(written(compare(pairs, left), "links")))
    classes = sketched.join(found, sketched["text_key"] == found["node"], "left").select(
        "doc_id", "text_key", "n_runs", F.coalesce("component", "text_key").alias("class")
    )
    groups = classes.where("n_runs > 0").groupBy("class").agg(
        F.min("doc_id").alias("smallest"), F.count("*").alias("size")
    )
    joined = classes.join(groups.withColumnRenamed("class", "of"), (F.col("class") == F.col("of")) & (F.col("n_runs") > 0), "left")
    return joined.select(
        "doc_id", "text_key",
        F.coalesce("smallest", "doc_id").alias("group_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The document with the smallest ``doc_id`` of every group, with the columns of ``docs``.

    If that row stands there several times, one of them stays. Documents without words all stay.
    """
    groups = written(group_duplicates(docs), "groups")
    kept = groups.where(F.col("group_id").eqNullSafe(F.col("doc_id"))).select(
        F.col("doc_id").alias("kept_id"), F.col("text_key").alias("kept_key")
    ).distinct()
    row = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", text_key().alias("key"))
    same = row["doc_id"].eqNullSafe(kept["kept_id"]) & (row["key"] == kept["kept_key"])
    return row.join(kept, same, "left_semi").dropDuplicates(["doc_id", "key"]).select("row.*")


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return group_duplicates(read_documents(spark, folder)).drop("text_key")
