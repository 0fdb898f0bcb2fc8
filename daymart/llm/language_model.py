"""Scoring texts with a recurrent language model that is trained on the corpus itself.

Word counts are taken over all training texts. The network tells the most frequent words apart; all
other words fall into classes by their last two bytes, within which a word's probability follows
its count. Counts of rare words are looked up by a join, so the vocabulary may outgrow any machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymart.llm import gru
from daymart.llm.languages import in_fold
from daymart.llm.texts import read_documents, signed, short_batches, slices, split_words, word_hashes, written

WORD_CLASSES = 16
CLASS_WORDS = 64
#: Classes of the words that the network does not tell apart.
ENDING_CLASSES = 32
HIDDEN = 16
#: The most words whose counts every task holds (16 bytes each).
LISTED_WORDS = 1 << 18
#: Documents on which the network is first tuned in one place, before all tasks go on from there.
WARM_UP_DOCUMENTS = 4000
#: Training cuts texts into lanes of at most so many tokens; scoring never does.
LANE_TOKENS = 512
LANES = 1024
SMOOTHING = 0.1
SLICE_BYTES = 16 << 20
END_KEY = np.uint64(xxhash.xxh3_64_intdigest(b""))


def endings(words: pa.Array) -> np.ndarray:
    """The ending class of each word."""
    if not len(words):
        return np.empty(0, np.int64)
    offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset :][: len(words) + 1]
    data = np.frombuffer(words.buffers()[2], np.uint8).astype(np.int64)
    last, before = data[offsets[1:] - 1], data[np.maximum(offsets[1:] - 2, offsets[:-1])]
    return (31 * before + last) % ENDING_CLASSES


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` (its hash), ``ending`` and ``n`` for each distinct token, ends of texts included."""

    short_batches(docs)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SLICE_BYTES):
            words = split_words(batch.column("text"), lower=True)
            keys = np.append(word_hashes(words.distinct), END_KEY)
            counts = np.append(np.bincount(words.codes, minlength=len(words.distinct)), len(batch))
            columns = [signed(keys), pa.array(np.append(endings(words.distinct), 0)), pa.array(counts)]
            yield pa.record_batch(columns, ["word", "ending", "n"])

    found = docs.select("text").mapInArrow(run, "word long, ending long, n long")
    return found.groupBy("word").agg(F.max("ending").alias("ending"), F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """What every task knows of the words.

    ``keys`` (sorted) and ``counts`` list the frequent words; ``places`` holds a word's place in the
    network's classes, or -1. ``ending_totals``: for each ending class the smoothed count of all its
    words; ``tokens`` and ``words``: all training tokens, and how many are distinct.
    """

    keys: np.ndarray
    counts: np.ndarray
    places: np.ndarray
    ending_totals: np.ndarray
    tokens: int
    words: int

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count (-1 if not listed) and place (-1 if it has none) of each word."""
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        listed = self.keys[at] == keys
        return np.where(listed, self.counts[at], -1), np.where(listed, self.places[at], -1)


def build_vocabulary(counted: DataFrame) -> Vocabulary:
    """List the frequent words and sum up the others, from ``count_words``."""
    level = F.floor(F.log2("n") * 16)
    levels = sorted(counted.groupBy(level.alias("level")).count().collect(), reverse=True)
    lowest, listed = float("inf"), 0
    for row in levels:
        listed += row["count"]
        if listed > LISTED_WORDS:
            break
        lowest = row["level"]
    # At most LISTED_WORDS rows by the choice of the lowest level.
    table = counted.where(level >= lowest).select("word", "ending", "n").toArrow()
    keys = table["word"].to_numpy().view(np.uint64)
    counts, ending = table["n"].to_numpy(), table["ending"].to_numpy()
    if not (keys == END_KEY).any():
        keys, counts, ending = np.append(keys, END_KEY), np.append(counts, 0), np.append(ending, 0)
    order = np.lexsort((keys, -counts, keys != END_KEY))[: WORD_CLASSES * CLASS_WORDS]
    places = np.full(len(keys), -1)
    places[order] = np.arange(len(order))
    totals = np.full(ENDING_CLASSES, SMOOTHING)
    sums = counted.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()
    for row in sums:
        totals[row["ending"]] += row["n"] + SMOOTHING * row["words"]
    np.subtract.at(totals, ending[order], np.where(counts[order] > 0, counts[order] + SMOOTHING, 0))
    order = np.argsort(keys)
    return Vocabulary(
        keys[order], counts[order], places[order], np.maximum(totals, SMOOTHING),
        sum(row["n"] for row in sums), sum(row["words"] for row in sums),
    )


@dataclass
class Tokens:
    """The tokens of several texts in a row, each text closed by its end.

    ``word`` numbers a token among the distinct words (the end comes last); ``symbol``, ``cls`` and
    ``inner`` are what the network reads and predicts for it.
    """

    word: np.ndarray
    symbol: np.ndarray
    cls: np.ndarray
    inner: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    keys: np.ndarray
    counts: np.ndarray
    ending: np.ndarray


def tokenize(texts: pa.Array, known: Vocabulary) -> Tokens:
    words = split_words(texts, lower=True)
    keys = np.append(word_hashes(words.distinct), END_KEY)
    ending = np.append(endings(words.distinct), 0)
    counts, places = known.look_up(keys)
    own = places >= 0
    symbol = np.where(own, places, WORD_CLASSES * CLASS_WORDS + ending)
    cls = np.where(own, places // CLASS_WORDS, WORD_CLASSES + ending)
    word = np.insert(words.codes.astype(np.int64), words.ends, len(words.distinct))
    lengths = words.counts + 1
    return Tokens(
        word, symbol[word], cls[word], np.where(own, places % CLASS_WORDS, 0)[word],
        np.cumsum(lengths) - lengths, lengths, keys, counts, ending,
    )


START = WORD_CLASSES * CLASS_WORDS + ENDING_CLASSES


def lanes(tokens: Tokens) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """All tokens of some texts, as groups of lanes of similar length for training."""
    before = np.concatenate([[START], tokens.symbol[:-1]])
    before[tokens.starts] = START
    pieces = -(-tokens.lengths // LANE_TOKENS)
    number = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = np.repeat(tokens.starts, pieces) + number * LANE_TOKENS
    lengths = np.minimum(np.repeat(tokens.lengths, pieces) - number * LANE_TOKENS, LANE_TOKENS)
    order = np.argsort(-lengths, kind="stable")
    groups = [order[i : i + LANES] for i in range(0, len(order), LANES)]
    for i in np.random.default_rng(1).permutation(len(groups)):
        group = groups[i]
        step = np.arange(lengths[group].max())[:, None]
        at = np.minimum(starts[group] + step, len(before) - 1)
        yield before[at], np.where(step < lengths[group], tokens.cls[at], -1), tokens.inner[at]


def train_network(docs: DataFrame, known: Vocabulary) -> gru.Network:
    """Train on all texts: a warm-up on a bounded sample, then one pass in which every task goes on
    from there over its own texts. The tasks' weights are averaged by the tokens they have seen."""
    net = gru.new_network(START + 1, HIDDEN, WORD_CLASSES + ENDING_CLASSES, WORD_CLASSES, CLASS_WORDS)
    sums = np.zeros(len(net.packed()), np.float32)
    share = float(WARM_UP_DOCUMENTS << 30) / max(1, docs.count())
    few = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share).select("doc_id", "text")
    spread = docs.sparkSession.sparkContext.broadcast((known, net, sums))

    def warm_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, first, sums = spread.value
        mine, sums = first.unpacked(first.packed().copy()), sums.copy()
        for batch in slices(batches):
            gru.train(mine, sums, lanes(tokenize(batch.column("text"), known)))
        yield pa.record_batch([[mine.packed().tobytes()], [sums.tobytes()]], ["weights", "sums"])

    warm = few.repartition(1).sortWithinPartitions("doc_id", "text").select("text")
    for row in warm.mapInArrow(warm_up, "weights binary, sums binary").collect():
        net = net.unpacked(np.frombuffer(row["weights"], np.float32))
        sums = np.frombuffer(row["sums"], np.float32)
    shared = docs.sparkSession.sparkContext.broadcast((known, net, sums))
    schema = "part long, tokens double, weights binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, first, sums = shared.value
        mine, sums, seen = first.unpacked(first.packed().copy()), sums.copy(), 0
        for batch in slices(batches, limit=SLICE_BYTES):
            tokens = tokenize(batch.column("text"), known)
            gru.train(mine, sums, lanes(tokens))
            seen += len(tokens.word)
        if seen:
            part = TaskContext.get().partitionId()
            yield pa.record_batch([[part], [float(seen)], [mine.packed().tobytes()]], ["part", "tokens", "weights"])

    def average(models: pa.Table) -> pa.Table:
        total = sum(models["tokens"].to_pylist())
        parts = sorted(zip(*(models[name].to_pylist() for name in ("part", "tokens", "weights"))))
        weights = sum(np.frombuffer(x, np.float32) * (n / total) for _, n, x in parts)
        return pa.table({"part": [parts[0][0] // 32], "tokens": [total], "weights": [weights.astype(np.float32).tobytes()]})

    models = docs.select("text").mapInArrow(run, schema)
    for _ in range(3):  # by groups of 32, so that no task holds the weights of all others
        models = models.groupBy(F.floor(F.col("part") / 32)).applyInArrow(average, schema)
    models = models.toArrow()
    return net.unpacked(np.frombuffer(average(models)["weights"][0].as_py(), np.float32)) if len(models) else net


def network_scores(net: gru.Network, tokens: Tokens, window: int = 16) -> np.ndarray:
    """Natural log of the network's probability for each text, its state carried from start to end."""
    order = np.argsort(-tokens.lengths, kind="stable")
    starts, lengths = tokens.starts[order], tokens.lengths[order]
    totals = np.zeros(len(order))
    state = np.zeros((len(order), HIDDEN), np.float32)
    symbols = np.full(len(order), START)
    states, lives, places = [], [], []
    for step in range(lengths.max(initial=0)):
        live = np.searchsorted(-lengths, -step)
        state, _ = gru.step(net, state[:live], symbols[:live])
        place = starts[:live] + step
        symbols = tokens.symbol[place]
        states.append(state)
        lives.append(np.arange(live))
        places.append(place)
        if len(states) * live >= 1 << 16 or len(states) >= 64 * window or step + 1 == lengths[0]:
            at = np.concatenate(places)
            chances, _ = gru.outputs(net, np.concatenate(states), tokens.cls[at], tokens.inner[at])
            totals += np.bincount(np.concatenate(lives), chances, len(totals))
            states, lives, places = [], [], []
    out = np.empty(len(order))
    out[order] = totals
    return out


def score(docs: DataFrame, counted: DataFrame, known: Vocabulary, net: gru.Network) -> DataFrame:
    """Log10 probability of every whole text: ``doc_id, n_tokens, n_known, base_score, score``.

    ``base_score`` comes from smoothed word counts alone, ``score`` from the model. A null or empty
    text has one token, its end. One row per input row; other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast((known, net))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, net = shared.value
        row = TaskContext.get().partitionId() << 33
        base = np.log10(known.tokens + SMOOTHING * (known.words + 1))
        for batch in slices(batches, limit=SLICE_BYTES):
            tokens = tokenize(batch.column("text"), known)
            owner = np.repeat(np.arange(len(batch)), tokens.lengths)
            listed = tokens.counts >= 0
            worth = np.where(listed, np.log10(np.maximum(tokens.counts, 0) + SMOOTHING), 0)
            rare = tokens.cls >= WORD_CLASSES
            sums = lambda values, mask=slice(None): np.bincount(owner[mask], values[mask], len(batch))
            base_score = sums(worth[tokens.word]) - tokens.lengths * base
            inner = (worth - np.log10(known.ending_totals)[tokens.ending])[tokens.word]
            model = network_scores(net, tokens) / np.log(10) + sums(inner, rare)
            seen = sums((tokens.counts > 0)[tokens.word].astype(float)).astype(np.int64)
            open_ = ~listed[tokens.word]
            rest, ends = tokens.keys[tokens.word[open_]], np.cumsum(np.bincount(owner[open_], minlength=len(batch)))
            offsets = np.concatenate([[0], ends]).astype(np.int32)
            columns = [pa.array(row + np.arange(len(batch))), batch.column("doc_id"), pa.array(tokens.lengths)]
            columns += [pa.array(x) for x in (seen, base_score, model)]
            columns += [pa.ListArray.from_arrays(offsets, signed(rest))]
            row += len(batch)
            yield pa.record_batch(columns, "row doc_id n_tokens n_known base_score score rest".split())

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", "text").mapInArrow(
        run,
        f"row long, doc_id {kind}, n_tokens long, n_known long, base_score double, score double, rest array<long>",
    )
    scored = written(scored, "scores")
    rest = scored.select("row", F.explode("rest").alias("word"))
    found = rest.join(counted.select("word", "n"), "word", "left").groupBy("row").agg(
        F.count("n").alias("more"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("worth")
    )
    worth = F.coalesce("worth", F.lit(0.0))
    return scored.join(found, "row", "left").select(
        "doc_id", "n_tokens",
        (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        (F.col("base_score") + worth).alias("base_score"),
        (F.col("score") + worth).alias("score"),
    )


def run_document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Learn from nine tenths of the documents, then score all of them."""
    docs = read_documents(spark, folder)
    training = docs.where(~in_fold(10, 0))
    counted = written(count_words(training), "word-counts")
    known = build_vocabulary(counted)
    scored = score(docs, counted, known, train_network(training, known))
    return scored.select(
        "doc_id", in_fold(10, 0).alias("held_out"), "n_tokens", "n_known",
        F.lit(known.tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )
