"""Quality rules: fixed limits on a document's statistics, and boosted trees over them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymart.llm import trees
from daymart.llm.sampling import labelled_sample
from daymart.llm.texts import mixed, read_documents, short_batches, slices, split_words, starts_inside, window_hashes

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = b"#*$%&|<>"
BLANKS = b"\t\n\v\f\r "
CAPITALS = bytes(range(65, 91))
#: Features of the trees, and how each may move the probability that a document is good: -1 means
#: that more of it never helps.
FEATURES = {
    "log_words": 0,
    "mean_word_length": 0,
    "symbol_share": -1,
    "duplicate_line_share": -1,
    "repeated_word_share": -1,
    "capital_share": -1,
    "exclamation_share": -1,
}
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Documents are dropped only when the trees are fairly sure, so that clean ones stay.
MIN_PROBABILITY = 0.3


def statistics(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each text its ``COUNTS``, and its features for the trees."""
    words = split_words(texts)
    raw = [text or b"" for text in texts.cast(pa.binary()).to_pylist()]
    without = lambda chars: np.array([len(x) - len(x.translate(None, chars)) for x in raw], np.int64)
    chars = pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False)
    doubled = np.zeros(len(raw), np.int64)
    for i, text in enumerate(raw):
        lines = [line for line in text.split(b"\n") if line.strip()]
        doubled[i] = len(lines) - len(set(lines))
    counts = np.stack(
        [words.counts, chars - without(BLANKS), without(SYMBOLS), doubled, _repeated_words(words)], 1
    )
    n, letters = np.maximum(counts[:, 0], 1), np.maximum(counts[:, 1], 1)
    shares = [counts[:, 2] / letters, counts[:, 3] / n, counts[:, 4] / n]
    shares += [without(CAPITALS) / letters, without(b"!") / letters]
    return counts, np.stack([np.log1p(counts[:, 0]), letters / n, *shares], 1)


def _repeated_words(words) -> np.ndarray:
    """Per text, the words inside a run of three words that the text holds at least twice."""
    owner = words.text_of_word()
    places = np.flatnonzero(starts_inside(words, 3))
    runs = window_hashes(words.hashes(), 3)[places] + mixed(owner[places].astype(np.uint64) + np.uint64(1))
    order = np.argsort(runs)
    same = runs[order][1:] == runs[order][:-1]
    again = places[order[np.concatenate([[False], same]) | np.concatenate([same, [False]])]]
    covered = np.zeros(len(owner), bool)
    for step in range(3):
        covered[again + step] = True
    return np.bincount(owner[covered], minlength=len(words.ends))


def fit(docs: DataFrame, labels: DataFrame, per_label: int = 10_000) -> trees.Trees:
    """Fit the trees on documents labelled good (1) or bad (0) in ``labels`` (doc_id, quality).

    ``per_label`` bounds the sample: about so many documents of each label, or all of them.
    Documents without a label are not learned from; without any, every document counts as good.
    """
    short_batches(docs)
    chosen = labelled_sample(labels.select("doc_id", "quality"), "quality", "doc_id", per_label)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            _, features = statistics(batch.column("text"))
            columns = [batch.column("quality"), *(pa.array(x) for x in features.T)]
            yield pa.record_batch(columns, ["quality", *FEATURES])

    # The sample holds at most a few bytes for each of its bounded number of rows.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality")
    kind = rows.schema["quality"].dataType.simpleString()
    found = rows.mapInArrow(run, ", ".join([f"quality {kind}", *(f"{x} double" for x in FEATURES)]))
    table = found.toArrow().sort_by([(name, "ascending") for name in ("quality", *FEATURES)])
    features = np.stack([table[name].to_numpy() for name in FEATURES], 1)
    quality = table["quality"].to_numpy().astype(float)
    if not len(quality):
        features, quality = np.zeros((1, len(FEATURES))), np.ones(1)
    return trees.fit(features, quality, np.array(list(FEATURES.values())))


def judge(texts: pa.Array, model: trees.Trees) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Counts, whether the fixed limits fail, whether the text is kept, and its probability."""
    counts, features = statistics(texts)
    failed = (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > MAX_REPEATED_PERCENT * counts[:, 0])
    probability = model.probability(features)
    return counts, failed, ~failed & (probability >= MIN_PROBABILITY), probability


def score(docs: DataFrame, model: trees.Trees) -> DataFrame:
    """Every document's counts and verdict: ``doc_id``, the five ``COUNTS``, ``base_failed``,
    ``kept``, ``probability``.

    A null or empty text has no words and fails. One row per input row; other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts, *verdict = judge(batch.column("text"), shared.value)
            columns = [batch.column("doc_id"), *map(pa.array, counts.T), *map(pa.array, verdict)]
            yield pa.record_batch(columns, ["doc_id", *COUNTS, "base_failed", "kept", "probability"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    fields = [f"doc_id {kind}", *(f"{name} long" for name in COUNTS)]
    fields += ["base_failed boolean", "kept boolean", "probability double"]
    return docs.select("doc_id", "text").mapInArrow(run, ", ".join(fields))


def keep_good(docs: DataFrame, model: trees.Trees) -> DataFrame:
    """The documents that pass, with all their columns; nothing is shuffled."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pa.array(judge(batch.column("text"), shared.value)[2]))

    return docs.mapInArrow(run, docs.schema)


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the trees on the labelled documents and judge all documents."""
    docs = read_documents(spark, folder)
    return score(docs, fit(docs, read_labels(spark, folder)))
