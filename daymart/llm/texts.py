"""Words of many texts at once: splitting, hashing and rolling windows over Arrow columns.

A word is a run of characters other than the six ASCII white-space characters. Texts are taken in
slices of bounded size, so that a task's memory does not depend on how long the texts of a batch are.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymart import session

#: Small enough for the arrays made from a slice to stay in a processor's cache.
SLICE_BYTES = 2 << 20
BATCH_ROWS = 1000
FACTOR = 0x9E3779B97F4A7C15
WORD_MASK = (1 << 64) - 1


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to a new table in the cluster's shared folder, and read back.

    Later steps then start from files that survive a lost executor instead of computing ``df``
    again.
    """
    spark = df.sparkSession
    path = session.fresh_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_position(df: DataFrame) -> DataFrame:
    """Add ``position``, which rises in the order in which the rows of ``df`` were written.

    Spark reads large files first, so the order of a table read from files is taken from their names
    and the rows' places in them. Other tables are numbered in the order they have.
    """
    try:
        placed = df.select("*", F.col("_metadata.file_name").alias("in_file"), F.col("_metadata.row_index").alias("in_row"))
    except AnalysisException:
        return df.withColumn("position", F.monotonically_increasing_id())
    rows = placed.groupBy("in_file").agg(F.max("in_row") + 1).collect()
    # File numbers are filled up with zeros to five digits; longer names have higher numbers.
    rows.sort(key=lambda row: (len(row[0]), row[0]))
    starts = [0, *itertools.accumulate(row[1] for row in rows)]
    files = df.sparkSession.createDataFrame(
        [(row[0], start) for row, start in zip(rows, starts)], "in_file string, start long"
    )
    return placed.join(F.broadcast(files), "in_file").select(*df.columns, (F.col("start") + F.col("in_row")).alias("position"))


def short_batches(table: DataFrame) -> None:
    """Let Spark hand few rows at a time to Python from now on in this session.

    Spark's default of 10,000 rows suits short rows; as many documents fill hundreds of MB, on both
    sides of the exchange. ``slices`` puts short texts together again.
    """
    table.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def text_key() -> "F.Column":
    """A 64-bit fingerprint of a text; equal texts share it. A null text counts as empty."""
    return F.xxhash64(F.coalesce(F.col("text"), F.lit("")))


def slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Deal rows out anew, so that each batch holds about ``limit`` bytes of text, or one row."""
    waiting, held = [], 0
    for batch in filter(len, batches):
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(sizes)]
        for start, end in zip(cuts, cuts[1:]):
            waiting.append(batch.slice(start, end - start))
            held += int(sizes[start:end].sum())
            if held >= limit:
                yield pa.concat_batches(waiting)
                waiting, held = [], 0
    if waiting:
        yield pa.concat_batches(waiting)


@dataclass
class Words:
    """The words of a slice of texts, one after another.

    ``codes`` holds a number for every word, an index into ``distinct``; ``ends`` holds for each
    text the place after its last word.
    """

    codes: np.ndarray
    distinct: pa.Array
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.ends, prepend=0)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.ends)), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash for every word."""
        return word_hashes(self.distinct)[self.codes]


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash for each entry."""
    values = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Split texts into words; null texts have none. ``lower`` maps A-Z to a-z first."""
    texts = pc.fill_null(texts, "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    found = lists.flatten()
    filled = pc.greater(pc.binary_length(found), 0)
    before = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
    ends = before[np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))]
    coded = found.filter(filled).dictionary_encode()
    return Words(coded.indices.to_numpy(zero_copy_only=False), coded.dictionary, ends.astype(np.int64))


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one, so that their order says nothing about their source."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` consecutive entries, sensitive to their order.

    Runs of 1, 2, 4, ... entries are combined pairwise, so the work grows with the logarithm of
    ``size``. Runs may cross the border of two texts; see ``starts_inside``.
    """
    part, span, done, out = hashes, 1, 0, None
    while done < size:
        shift = np.uint64(pow(FACTOR, span, 1 << 64))
        if size & span:
            tail = part[done:]
            out = tail if out is None else out[: len(tail)] * shift + tail
            done += span
        part = part[: max(0, len(part) - span)] * shift + part[span:]
        span *= 2
    return mixed(out[: max(0, len(hashes) - size + 1)])


def starts_inside(words: Words, size: int) -> np.ndarray:
    """For each place in ``window_hashes(..., size)``: whether the run stays inside one text."""
    last = np.repeat(words.ends, words.counts)[: max(0, len(words.codes) - size + 1)]
    return np.arange(len(last)) + size <= last


def signed(values: np.ndarray) -> pa.Array:
    """Unsigned 64-bit hashes as a column of Spark longs."""
    return pa.array(np.ascontiguousarray(values).view(np.int64))
