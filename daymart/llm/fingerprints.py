"""Near-duplicates by SimHash: fingerprints of 64 bits that differ in few bits link their documents.

Cut the free bits of a fingerprint into six blocks. Fingerprints that differ in at most four bits then
agree in two blocks, whichever these are. So each fingerprint is dealt to one bucket for every pair of
blocks, and only members of a bucket are compared. A bucket that is too large for that is dealt again by
the bits that its members may still differ in. Every dealing fixes a third of them, so this ends.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daymart.llm.components import components
from daymart.llm.texts import Words, read_documents, short_batches, signed, slices, split_words, written
from daymart.operators.joins import skew_join

SHINGLE_WORDS = 4
SEED = 42
FAR_BITS = 4
BLOCKS = 6
#: Members of a bucket that are compared with each other in one task; larger buckets are dealt again.
BUCKET_ROWS = 1000
LOW_BITS = np.uint64(0x0101010101010101)


def shingles(words: Words) -> tuple[pa.Array, np.ndarray]:
    """All runs of four words, joined by a blank, and the text of each. A shorter text is one run."""
    found, owner = words.distinct.take(pa.array(words.codes)), words.text_of_word()
    texts, owners = [], []
    for size in range(1, SHINGLE_WORDS + 1):
        runs = max(0, len(found) - size + 1)
        ends = np.repeat(words.ends, words.counts)[:runs]
        whole = np.arange(runs) + size <= ends
        if size < SHINGLE_WORDS:
            whole &= np.repeat(words.counts, words.counts)[:runs] == size
        at = pa.array(np.flatnonzero(whole))
        parts = [found.slice(i, runs).take(at) for i in range(size)] if len(at) else [found.slice(0, 0)]
        texts.append(pc.binary_join_element_wise(*parts, " "))
        owners.append(owner[:runs][whole])
    return pa.concat_arrays(texts), np.concatenate(owners)


def majority_bits(hashes: np.ndarray, owner: np.ndarray, n_texts: int) -> np.ndarray:
    """For each text, the bits that are set in over half of its hashes; zero without any.

    Eight bits are counted at a time, in the eight bytes of one number, over at most 255 hashes.
    """
    order = np.argsort(owner, kind="stable")
    hashes, owner = hashes[order], owner[order]
    counts = np.bincount(owner, minlength=n_texts)
    set_in = np.zeros((n_texts, 64), np.int64)
    if len(hashes):
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        place = np.arange(len(owner)) - np.repeat(starts, np.diff(starts, append=len(owner)))
        parts = np.flatnonzero(place % 255 == 0)
        for bit in range(8):
            sums = np.add.reduceat((hashes >> np.uint64(bit)) & LOW_BITS, parts)
            lanes = sums.astype("<u8").view(np.uint8).reshape(-1, 8).astype(np.int64)
            set_in[owner[starts], bit::8] = np.add.reduceat(lanes, np.searchsorted(parts, starts))
    return np.packbits(2 * set_in > counts[:, None], axis=1, bitorder="little").view("<u8")[:, 0]


def fingerprint(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (64 bits, as a long) of every document.

    A-Z count as a-z. Words are separated by ASCII white space. Texts without words get zero.
    """
    short_batches(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, owner = shingles(split_words(batch.column("text"), lower=True))
            values = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, values, itertools.repeat(SEED)), np.uint64, len(values))
            made = signed(majority_bits(hashes, owner, len(batch)))
            yield pa.record_batch([batch.column("doc_id"), made], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint long")


def finer_masks(mask: int) -> list[int]:
    """``mask`` with two of six blocks of its free bits added, for every choice of two."""
    free = [bit for bit in range(64) if not mask >> bit & 1]
    # Bits next to each other go to different blocks, so that blocks are alike in how much they vary.
    blocks = [sum(1 << bit for bit in free[i::BLOCKS]) for i in range(BLOCKS)]
    return [mask | sum(chosen) for chosen in itertools.combinations(blocks, BLOCKS - FAR_BITS)]


def deal(members: DataFrame) -> DataFrame:
    """Each ``fingerprint`` once for every mask that follows from its own: ``mask, shared, fingerprint``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints, masks = (batch.column(name).to_numpy().view(np.uint64) for name in ("fingerprint", "mask"))
            for mask in np.unique(masks):
                chosen = prints[masks == mask]
                for finer in map(np.uint64, finer_masks(int(mask))):
                    columns = [np.full(len(chosen), finer), chosen & finer, chosen]
                    yield pa.record_batch([signed(x) for x in columns], ["mask", "shared", "fingerprint"])

    return members.select("fingerprint", "mask").mapInArrow(run, "mask long, shared long, fingerprint long")


def whole_buckets(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    """Deal sorted rows anew, so that no bucket of up to ``limit`` rows is cut."""
    held = None
    for batch in filter(len, batches):
        batch = batch if held is None else pa.concat_batches([held, batch])
        place, size = (batch.column(name)[-1].as_py() for name in ("place", "size"))
        cut = len(batch) if place == size or size > limit else len(batch) - place
        yield batch.slice(0, cut)
        held = batch.slice(cut)
    if held is not None:
        yield held


def join_close(prints: np.ndarray, place: np.ndarray, size: np.ndarray) -> np.ndarray:
    """For each row of whole buckets, the first row that a chain of close members leads to."""
    pairs = []
    for step in range(1, int(size.max(initial=1))):
        first = np.flatnonzero(place + step <= size)
        near = np.bitwise_count(prints[first] ^ prints[first + step]) <= FAR_BITS
        pairs.append(np.stack([first[near], first[near] + step]))
    low, high = np.concatenate(pairs, axis=1) if pairs else np.empty((2, 0), int)
    label = np.arange(len(prints))
    while (apart := label[low] != label[high]).any():
        ends = np.sort([label[low[apart]], label[high[apart]]], axis=0)
        np.minimum.at(label, ends[1], ends[0])
        while (label != label[label]).any():
            label = label[label]
    return label


def close_links(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints which chains of at most four differing bits join.

    A bucket gives fewer links than it has members, whatever their number of close pairs.
    """

    limit = BUCKET_ROWS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_buckets(batches, limit):
            values = {name: batch.column(name).to_numpy() for name in ("fingerprint", "place", "size")}
            small = values["size"] <= limit
            few = [x[small] for x in values.values()]
            label = join_close(few[0].view(np.uint64), *few[1:])
            linked = np.flatnonzero(label != np.arange(len(label)))
            many = batch.filter(pa.array(~small))
            yield pa.record_batch(
                [
                    pa.concat_arrays([pa.array(few[0][linked]), many.column("fingerprint")]),
                    pa.concat_arrays([pa.array(few[0][label[linked]]), pa.nulls(len(many), pa.int64())]),
                    pa.concat_arrays([pa.nulls(len(linked), pa.int64()), many.column("mask")]),
                ],
                ["a", "b", "mask"],
            )

    members, links = prints.select("fingerprint", F.lit(0).cast("long").alias("mask")), []
    bucket = Window.partitionBy("mask", "shared")
    while True:
        dealt = (
            deal(members)
            .withColumn("place", F.row_number().over(bucket.orderBy("fingerprint")))
            .withColumn("size", F.count("*").over(bucket))
            .where("size > 1")
        )
        found = written(dealt.mapInArrow(run, "a long, b long, mask long"), "close-prints")
        links.append(found.where("b is not null").select("a", "b"))
        members = found.where("b is null").select(F.col("a").alias("fingerprint"), "mask")
        if members.isEmpty():
            break
    for more in links[1:]:
        links[0] = links[0].unionByName(more)
    return links[0].distinct()


def group_close(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Documents whose fingerprints differ in at most four bits are linked. ``component_id`` is the smallest
    ``doc_id`` that links lead to, the document's own included; null ids count only where there is no
    other. Null, empty and blank texts have fingerprint zero and are linked like any other. Repeated rows
    each give a row, and an empty table gives none.
    """
    made = written(fingerprint(docs), "fingerprints")
    prints = written(made.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "distinct-prints")
    found = components(close_links(prints)).withColumnRenamed("node", "fingerprint")
    placed = prints.join(found, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    ids = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    named = written(placed.join(ids, "component").select("fingerprint", "component_id"), "print-components")
    # Copies share a fingerprint, so one of them may stand in a large part of all rows.
    return skew_join(made, named, ["fingerprint"]).select(
        "doc_id", F.lower(F.lpad(F.hex("l.fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def run_close_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint and component of every document."""
    return group_close(read_documents(spark, folder))
