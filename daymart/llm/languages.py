"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import functools
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymart.llm.sampling import labelled_sample
from daymart.llm.texts import mixed, read_documents, short_batches, slices

UNDETERMINED = "und"
#: Most entries of the log-probability matrix (languages x buckets), 4 bytes each.
MATRIX_SIZE = 1 << 22
MOST_BUCKETS = 1 << 16
GRAM_SIZES = (1, 2, 3)
#: Every character takes part in several n-grams, so slices are shorter than for words.
SLICE_BYTES = 1 << 18


@dataclass
class LanguageModel:
    """``log_probs[b, i]``: log probability of n-gram bucket ``b`` in ``languages[i]``."""

    languages: list[str]
    log_probs: np.ndarray
    log_priors: np.ndarray


@functools.cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def grams(texts: list[str | None], buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size: the text that each n-gram stands in, and the n-gram's bucket.

    Texts are lower-cased; everything between two letters counts as one blank, and words are
    framed by blanks.
    """
    lowered = [f" {(text or '').lower()} " for text in texts]
    chars = np.frombuffer("".join(lowered).encode("utf-32-le", "replace"), np.uint32)
    owner = np.repeat(np.arange(len(texts)), [len(text) for text in lowered])
    letter = _letters()[chars]
    first = np.diff(owner, prepend=-1) != 0
    keep = letter | first | np.concatenate([[False], letter[:-1]])
    chars, owner, letter = np.where(letter, chars, 32)[keep].astype(np.uint64), owner[keep], letter[keep]
    for size in GRAM_SIZES:
        n = max(0, len(chars) - size + 1)
        value, any_letter = np.full(n, size, np.uint64), np.zeros(n, bool)
        for i in range(size):
            value = value * np.uint64(0x110001) + chars[i : i + n]
            any_letter |= letter[i : i + n]
        inside = any_letter & (owner[:n] == owner[size - 1 : size - 1 + n])
        yield owner[:n][inside], (mixed(value[inside]) % np.uint64(buckets)).astype(np.int64)


def fit(labelled: DataFrame, per_language: int = 5000, smoothing: float = 0.1) -> LanguageModel:
    """Count n-grams per language over a bounded sample of ``doc_id, text, lang``.

    ``per_language`` bounds the sample: about so many documents of each language, or all of them.
    Rows without text or language are not learned from.
    """
    short_batches(labelled)
    sample = labelled_sample(
        labelled.where("text is not null").select("doc_id", "text", "lang"), "lang", "doc_id", per_language
    )
    documents = {row[0]: row[1] for row in sample.groupBy("lang").count().collect()}
    languages = sorted(documents)
    buckets = min(MOST_BUCKETS, 1 << (MATRIX_SIZE // max(1, len(languages))).bit_length() - 1)
    number = {language: i for i, language in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(languages) * buckets, np.int64)
        for batch in slices(batches, limit=SLICE_BYTES):
            labels = np.array([number[x] for x in batch.column("lang").to_pylist()], np.int64)
            for owner, bucket in grams(batch.column("text").to_pylist(), buckets):
                totals += np.bincount(labels[owner] * buckets + bucket, minlength=len(totals))
        cells = np.flatnonzero(totals)
        yield pa.record_batch([pa.array(cells), pa.array(totals[cells])], ["cell", "n"])

    counts = np.full(len(languages) * buckets, smoothing)
    if languages:
        found = sample.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
        found = found.toArrow()
        counts[found["cell"].to_numpy()] += found["n"].to_numpy()
    counts = counts.reshape(len(languages), buckets)
    priors = np.array([documents[language] for language in languages], float)
    return LanguageModel(
        languages,
        np.ascontiguousarray(np.log(counts / counts.sum(1, keepdims=True)).T, np.float32),
        np.log(priors / max(1.0, priors.sum())),
    )


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The likeliest language of every whole text: ``doc_id, lang_pred, score``.

    ``score`` is the language's posterior probability. Texts that are null or hold no letter get
    ``und`` and 0, and so does every text if the model knows no language. Ties go to the language
    that sorts first. One row per input row; only ``doc_id`` is carried along, only ``text`` read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        width = max(1, len(known.languages))
        for batch in slices(batches, limit=max(1 << 16, min(SLICE_BYTES, (16 << 20) // width))):
            n = len(batch)
            sums, seen = np.tile(known.log_priors, (n, 1)), np.zeros(n, np.int64)
            for owner, bucket in grams(batch.column("text").to_pylist(), len(known.log_probs) or 1):
                if len(owner) and known.languages:
                    starts = np.flatnonzero(np.diff(owner, prepend=-1))
                    sums[owner[starts]] += np.add.reduceat(known.log_probs[bucket], starts, dtype=float)
                    seen[owner[starts]] += 1
            names, scores = [UNDETERMINED] * n, np.zeros(n)
            if known.languages:
                best = sums.argmax(1)
                scores = 1 / np.exp(sums - sums.max(1, keepdims=True)).sum(1) * (seen > 0)
                names = [known.languages[i] if k else UNDETERMINED for i, k in zip(best, seen)]
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)],
                ["doc_id", "lang_pred", "score"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")


def in_fold(share: int, fold: int) -> "F.Column":
    """Whether a document falls into one of ``share`` folds, by its id; a null id counts as ''."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % share == fold


def run_language_identification(spark: SparkSession, folder: str) -> DataFrame:
    """Learn from two thirds of the documents, then predict the language of all of them."""
    docs = read_documents(spark, folder)
    model = fit(docs.where(~in_fold(3, 1)))
    return predict(docs, model).select("doc_id", in_fold(3, 1).alias("held_out"), "lang_pred", "score")
