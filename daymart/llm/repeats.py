"""Substring deduplication: seed and extend over passages that several documents share.

A document's seeds are its winnowed anchors: the smallest 20-word run within every window of 50
words. Two texts that share 50 words share the anchor in them. Documents are joined on anchors, each
shared anchor is extended both ways to the windows around it, and windows that also stand in an
earlier document are merged into the longest stretches that repeat.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymart.llm.texts import (
    Words,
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

WINDOW = 50
ANCHOR = 20
WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def window_anchors(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The start of every window that lies inside one text, its anchor, and the words' hashes."""
    hashes = words.hashes()
    least, span, steps = window_hashes(hashes, ANCHOR), 1, WINDOW - ANCHOR + 1
    while span < steps:
        shift = min(span, steps - span)
        least = np.minimum(least[: max(0, len(least) - shift)], least[shift:])
        span += shift
    starts = np.flatnonzero(starts_inside(words, WINDOW))
    return starts, least[starts], hashes


def anchors(docs: DataFrame) -> DataFrame:
    """The anchors of every text: ``anchor``, ``key``."""

    short_batches(docs)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch.column("text"))
            starts, found, _ = window_anchors(words)
            owner = words.text_of_word()[starts]
            # Neighbouring windows mostly share their anchor.
            new = (np.diff(owner, prepend=-1) != 0) | np.concatenate([[True], np.diff(found) != 0])[: len(found)]
            keys = batch.column("key").take(pa.array(owner[new]))
            yield pa.record_batch([signed(found[new]), keys], ["anchor", "key"])

    return docs.select("key", "text").mapInArrow(run, "anchor long, key long")


def extend(texts: DataFrame) -> DataFrame:
    """The windows around the shared anchors (``seeds``) of each text: ``window, key, id, start``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch.column("text"))
            starts, found, hashes = window_anchors(words)
            owner, seeds = words.text_of_word()[starts], batch.column("seeds")
            ends = np.searchsorted(owner, np.arange(len(batch) + 1))
            near = np.zeros(len(starts), bool)
            for i in range(len(batch)):
                mine = slice(ends[i], ends[i + 1])
                near[mine] = np.isin(found[mine].view(np.int64), seeds[i].values.to_numpy())
            starts, owner = starts[near], owner[near]
            at = pa.array(owner)
            places = starts - (words.ends - words.counts)[owner]
            columns = [signed(window_hashes(hashes, WINDOW)[starts]), batch.column("key").take(at)]
            columns += [batch.column("id").take(at), pa.array(places.astype(np.int32))]
            yield pa.record_batch(columns, ["window", "key", "id", "start"])

    return texts.select("key", "id", "text", "seeds").mapInArrow(
        run, "window long, key long, id long, start int"
    )


def repeated_windows(docs: DataFrame) -> DataFrame:
    """For every text ``key, first_id, starts``: its first document, and the places of the windows
    that also stand in an earlier document (null if none)."""
    id_ = F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("id")
    rows = docs.select(text_key().alias("key"), id_, "text")
    found = written(anchors(rows), "anchors")
    shared = found.groupBy("anchor").agg(F.min("key").alias("low"), F.max("key").alias("high"))
    shared = shared.where("low < high").select("anchor")
    seeds = found.join(shared, "anchor").groupBy("key").agg(F.collect_set("anchor").alias("seeds"))
    firsts = rows.groupBy("key").agg(F.min("id").alias("first_id"))
    # Hints keep the texts from being sorted: the other side of these joins is far smaller.
    chosen = firsts.join(seeds, "key").hint("shuffle_hash")
    windows = written(extend(rows.join(chosen, "key").where("id = first_id")), "windows")
    first = windows.groupBy("window").agg(F.min("id").alias("first"))
    again = windows.join(first, "window").where("id > first")
    starts = again.groupBy("key").agg(F.collect_list("start").alias("starts"))
    return firsts.join(starts, "key", "left")


def covered_words(count: int, starts: np.ndarray) -> np.ndarray:
    """Which of a text's words lie in a window that begins at one of ``starts``."""
    change = np.zeros(count + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + WINDOW, -1)
    return np.cumsum(change[:count]) > 0


def cut(text: bytes, covered: np.ndarray) -> bytes:
    """The text without its covered words and the white space after them."""
    spans = [match.span() for match in WORD.finditer(text)]
    edges = np.flatnonzero(np.diff(covered, prepend=False, append=False))
    out, kept = [], 0
    for first, after in zip(edges[::2], edges[1::2]):
        out.append(text[kept : spans[first][0]])
        kept = spans[after][0] if after < len(spans) else len(text)
    return b"".join(out) + text[kept:]


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Cut from every text the passages that an earlier document has.

    A word goes if it lies in a run of 50 words that also stands in a document with a smaller
    ``doc_id``, judged on the texts as they come in. Returns ``doc_id``, ``text`` (what is left),
    ``n_words``, ``n_removed`` and ``row`` (all columns as they were). Null texts have no words;
    documents without an id come after all others, and rows of one ``doc_id`` do not count as
    earlier than each other. One row per input row.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "text", text_key().alias("own_key"))
    found = repeated_windows(docs)
    joined = rows.join(found.hint("shuffle_hash"), rows["own_key"] == found["key"], "left")
    id_ = F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1))
    joined = joined.select("row", "doc_id", "text", "starts", (id_ > F.col("first_id")).alias("is_copy"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            counts = split_words(batch.column("text")).counts
            removed = np.zeros(len(texts), np.int64)
            copies = batch.column("is_copy").to_pylist()
            for i, (count, copy, starts) in enumerate(zip(counts, copies, batch.column("starts"))):
                if count >= WINDOW and (copy or starts.is_valid):
                    covered = np.ones(count, bool) if copy else covered_words(count, starts.values.to_numpy())
                    texts[i], removed[i] = cut(texts[i], covered), covered.sum()
            left = pa.array(texts, pa.binary()).cast(pa.string())
            columns = [batch.column("row"), batch.column("doc_id"), left, pa.array(counts), pa.array(removed)]
            yield pa.record_batch(columns, ["row", "doc_id", "text", "n_words", "n_removed"])

    schema = joined.select("row", "doc_id", "text").schema.add("n_words", "long").add("n_removed", "long")
    return joined.mapInArrow(run, schema)


def without_repeats(docs: DataFrame) -> DataFrame:
    """The documents with repeated passages cut out, in the columns of ``docs``.

    ``n_chars`` follows the text. Documents of which no word is left go.
    """
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        changed["n_chars"] = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("row.n_chars")).cast(kind)
    columns = [changed.get(name, F.col("row")[name]).alias(name) for name in docs.columns]
    return remove_repeats(docs).where("n_removed = 0 or n_removed < n_words").select(*columns)


def digests(cleaned: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed`` and the SHA-256 of the words left, joined by single spaces."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            sums = [hashlib.sha256(b" ".join((text or b"").split())).hexdigest() for text in texts]
            columns = [batch.column(name) for name in ("doc_id", "n_words", "n_removed")]
            yield pa.record_batch([*columns, pa.array(sums, pa.string())], ["doc_id", "n_words", "n_removed", "kept_sha256"])

    schema = cleaned.select("doc_id", "n_words", "n_removed").schema.add("kept_sha256", "string")
    return cleaned.select("doc_id", "text", "n_words", "n_removed").mapInArrow(run, schema)


def run_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Cut repeated passages from every document and report what is left."""
    return digests(remove_repeats(read_documents(spark, folder).select("doc_id", "text")))
