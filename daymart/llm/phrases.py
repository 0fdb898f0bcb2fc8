"""Collocations: phrases of two to four words that occur together more often than their parts suggest.

A phrase can only be frequent if its parts are. So three scans find, for growing lengths, the phrases whose
parts are frequent and which may be so themselves. They count 64-bit hashes, and pass on which hashes are
frequent in a bit map of fixed size. Neither ever misses a phrase, but both may let one too many through.

A fourth scan counts the phrases that remain exactly. Most of their occurrences belong to few phrases. These
are put into a double-array trie, and each task adds up their counts in place: all words of a slice of texts
start in the trie at once and go down level by level. All other phrases leave the task by name, with their
count in the slice, and are added up by a shuffle. So the number of phrases is bounded by no memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daymart.llm.texts import mixed, read_documents, short_batches, signed, slices, split_words, window_hashes, word_hashes, written

LONGEST = 4
LEAST_COUNT = 30
#: A phrase is dropped if a longer one around it has at least this percentage of its occurrences.
COVERED_PERCENT = 80
SCORE_SCALE = 2_000_000
TOP = 2000
#: The bit map of frequent hashes has 2 to this power bits (8 MB).
MAP_BITS = 26
#: The trie holds so many phrases at most: the most frequent ones of a sample of about so many words. This
#: only decides which way a phrase is counted.
TRIE_PHRASES = 100_000
SAMPLE_WORDS = 4_000_000
COUNTS = "lang string, phrase string, n_words int, n long"
END = "."
#: Children up to which a trie node is placed together with others.
SMALL_FAMILY = 16


@dataclass
class Tokens:
    """The words of a slice of texts with an end mark after each piece.

    ``codes`` points into ``distinct``; ``lang`` holds for each token an index into ``langs``.
    """

    codes: np.ndarray
    distinct: pa.Array
    is_word: np.ndarray
    lang: np.ndarray
    langs: pa.Array

    @cached_property
    def hashes(self) -> np.ndarray:
        return word_hashes(self.distinct)[self.codes]

    def keys(self, size: int) -> np.ndarray:
        """A hash for each run of ``size`` tokens in its language; a language's words differ from another's."""
        runs = window_hashes(self.hashes, size)
        seeds = mixed(word_hashes(self.langs) + np.uint64(size))
        return mixed(runs + seeds[self.lang[: len(runs)]])

    def whole(self, size: int) -> np.ndarray:
        """For each run of ``size`` tokens: whether all are words, and so of one piece."""
        runs = max(0, len(self.codes) - size + 1)
        return np.logical_and.reduce([self.is_word[i : i + runs] for i in range(size)])


def tokens(batch: pa.RecordBatch) -> Tokens:
    """Lower-case A-Z, and split texts at punctuation and line breaks into pieces, and those into words."""
    texts = pc.ascii_lower(pc.fill_null(batch.column("text"), ""))
    # No word holds a full stop, so it can mark the ends of pieces.
    texts = pc.replace_substring_regex(texts, r"[.,;:!?\n\x0B\f\r]+", f" {END} ")
    words = split_words(pc.binary_join_element_wise(texts, END, " "))
    langs = pc.fill_null(batch.column("lang"), "und").dictionary_encode()
    lang = langs.indices.to_numpy(zero_copy_only=False)
    is_word = pc.not_equal(words.distinct, END).to_numpy(zero_copy_only=False)
    return Tokens(words.codes, words.distinct, is_word[words.codes], lang[words.text_of_word()], langs.dictionary)


def scan(docs: DataFrame, make, schema: str) -> DataFrame:
    """``make(Tokens)`` for every slice of the texts; it yields record batches."""
    short_batches(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield from make(tokens(batch))

    return docs.select("text", "lang").mapInArrow(run, schema)


def hash_counts(docs: DataFrame, sizes: tuple[int, ...], known: np.ndarray | None = None, part: int = 0) -> DataFrame:
    """``key`` and ``n`` of the runs of these sizes whose runs of ``part`` words are all in the map ``known``.

    Without ``part``, rows with a ``lang`` and no ``key`` count all words of each language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def make(found: Tokens) -> Iterator[pa.RecordBatch]:
        parts = found.whole(part) & has(shared.value, found.keys(part)) if part else None
        for size in sizes:
            kept = found.whole(size)
            for i in range(size - part + 1 if part else 0):
                kept &= parts[i : i + len(kept)]
            keys, n = np.unique(found.keys(size)[kept], return_counts=True)
            yield pa.record_batch([pa.nulls(len(keys), pa.string()), signed(keys), pa.array(n)], ["lang", "key", "n"])
        if not part:
            n = pa.array(np.bincount(found.lang[found.is_word], minlength=len(found.langs)))
            yield pa.record_batch([found.langs, pa.nulls(len(n), pa.int64()), n], ["lang", "key", "n"])

    return scan(docs, make, "lang string, key long, n long").groupBy("lang", "key").agg(F.sum("n").alias("n"))


def has(known: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the map holds each key. It may also hold others with the same leading bits."""
    place = keys >> np.uint64(59 - len(known).bit_length())
    return (known[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def frequent_map(counts: DataFrame, least: int, known: np.ndarray | None = None) -> np.ndarray:
    """A bit map of the keys counted at least ``least`` times, and of what ``known`` holds.

    The driver gets one number for each 64 bits of the map at most.
    """
    place = F.shiftrightunsigned("key", 64 - MAP_BITS)
    rows = counts.where(F.col("key").isNotNull() & (F.col("n") >= least)).select(
        F.shiftright(place, 6).alias("at"), F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {64 - MAP_BITS}) & 63 as int))").alias("bit")
    ).groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    out = np.zeros(1 << MAP_BITS - 6, np.uint64) if known is None else known.copy()
    out[rows["at"].to_numpy()] |= rows["bits"].to_numpy().view(np.uint64)
    return out


class Trie:
    """A double-array trie over sequences of codes (from 1), for steps of many states at once.

    A state is a slot. The child of ``state`` by ``code`` is the slot ``base[state] + code``, if ``check`` of
    that slot is ``state``. ``ends`` holds for each state the number of the sequence that ends there, or -1.
    """

    def __init__(self, sequences: np.ndarray) -> None:
        """``sequences`` has a row for each sequence, filled up with zeros."""
        node = np.zeros(len(sequences), np.int64)
        parents, codes, last = [], [], np.zeros(len(sequences), np.int64)
        made, width = 1, int(sequences.max(initial=0)) + 1
        for column in sequences.T:
            on = column > 0
            edges, child = np.unique(node[on] * width + column[on], return_inverse=True)
            node[on] = last[on] = made + child
            parents.append(edges // width)
            codes.append(edges % width)
            made += len(edges)
        self._place(np.concatenate(parents), np.concatenate(codes), made)
        self.ends = np.full(len(self.check), -1, np.int64)
        self.ends[self.slot[last]] = np.arange(len(sequences))

    def _place(self, parent: np.ndarray, code: np.ndarray, nodes: int) -> None:
        """Find a base for each node so that no two children share a slot; large families come first."""
        starts = np.flatnonzero(np.diff(parent, prepend=-1))
        sizes = np.diff(starts, append=len(parent))
        widest = int(code.max(initial=0)) + 1
        free = np.ones(2 * len(parent) + 2 * widest + 2, bool)
        free[0] = False  # the root
        base, slot = np.zeros(nodes, np.int64), np.zeros(nodes, np.int64)
        at, top, before = 1, 1, widest
        for family in np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes > SMALL_FAMILY)]:
            start, size = starts[family], sizes[family]
            wanted = code[start : start + size] - code[start]
            if size > widest // 16:
                at = top  # a large family only fits behind all others
            elif size <= before // 2:
                at, before = 1, size  # a smaller one may fit into gaps that others left
            while True:
                if at + 64 + widest > len(free):
                    free = np.concatenate([free, np.ones(len(free), bool)])
                tries = at + np.flatnonzero(free[at : at + 64])
                for part in (wanted[1:3], wanted[3:8], wanted[8:]):
                    tries = tries[free[tries[:, None] + part].all(1)]
                if len(tries):
                    break
                at += 64
            at = first = tries[0]
            base[parent[start]] = first - code[start]
            free[first + wanted] = False
            slot[1 + start : 1 + start + size] = first + wanted
            top = max(top, first + int(wanted[-1]) + 1)
        # There are many small families. They try places at random, all of one size at once.
        rng = np.random.default_rng(1)
        for size in range(SMALL_FAMILY, 1, -1):
            waiting = starts[sizes == size]
            while len(waiting):
                places = rng.choice(np.flatnonzero(free[: len(free) - widest]), len(waiting))
                slots = places[:, None] + code[waiting[:, None] + np.arange(size)] - code[waiting][:, None]
                fits = np.flatnonzero(free[slots].all(1))
                owner = np.full(len(free), -1)
                owner[slots[fits]] = fits[:, None]
                fits = fits[(owner[slots[fits]] == fits[:, None]).all(1)]
                base[parent[waiting[fits]]] = places[fits] - code[waiting[fits]]
                slot[1 + waiting[fits][:, None] + np.arange(size)] = slots[fits]
                free[slots[fits]] = False
                if len(fits) < len(waiting) / 8:
                    free = np.concatenate([free, np.ones(len(free), bool)])
                waiting = np.delete(waiting, fits)
        # A single child fits into any free slot.
        single = starts[sizes == 1]
        places = np.flatnonzero(free)[: len(single)]
        base[parent[single]], slot[1 + single] = places - code[single], places
        self.slot = slot
        self.base = np.zeros(len(free), np.int64)
        self.base[slot] = base
        self.check = np.full(len(free) + widest, -1, np.int64)
        self.check[slot[1:]] = slot[parent]

    def step(self, states: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The states' children by the given codes, or -1 where there is none."""
        to = self.base[states] + codes
        return np.where((codes > 0) & (to > 0) & (self.check[to] == states), to, -1)


class PhraseTrie:
    """Counts its phrases (a table of ``lang, phrase``) over many slices of texts."""

    def __init__(self, phrases: pa.Table) -> None:
        self.phrases = phrases.combine_chunks()
        words = pc.split_pattern(self.phrases["phrase"].combine_chunks(), " ")
        coded = words.flatten().dictionary_encode()
        langs = self.phrases["lang"].combine_chunks().dictionary_encode()
        # The first step goes by language, so that all languages share a trie.
        sequences = np.zeros((len(phrases), LONGEST + 1), np.int64)
        sequences[:, 0] = langs.indices.to_numpy() + 1
        sizes = pc.list_value_length(words).to_numpy()
        sequences[:, 1:][np.arange(LONGEST) < sizes[:, None]] = coded.indices.to_numpy() + 1
        self.trie, self.words, self.langs, self.sizes = Trie(sequences), coded.dictionary, langs.dictionary, sizes

    def count(self, found: Tokens, known: np.ndarray, total: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Add the occurrences of the trie's phrases to ``total``; yields the counts of all other runs of one
        to four words that the map ``known`` holds with all runs that they begin with."""
        code_of = lambda values, held: pc.fill_null(pc.index_in(values, value_set=held), -1).to_numpy(zero_copy_only=False) + 1
        codes, slots = code_of(found.distinct, self.words)[found.codes], len(self.trie.check)
        at = np.arange(len(codes))
        # Equal runs share a number: their state in the trie, or one from ``slots`` on.
        runs = self.trie.step(np.zeros(len(found.langs), np.int64), code_of(found.langs, self.langs))
        runs = np.where(runs < 0, slots + np.arange(len(runs)), runs)[found.lang]
        for size in range(1, LONGEST + 1):
            held = found.whole(size) & has(known, found.keys(size))
            kept = np.append(held, np.zeros(len(codes) - len(held), bool))[at]
            at, runs = at[kept], runs[kept]
            last = at + size - 1
            states = self.trie.step(np.where(runs < slots, runs, 0), np.where(runs < slots, codes[last], 0))
            ends = np.where(states < 0, -1, self.trie.ends[states])
            total += np.bincount(ends[ends >= 0], minlength=len(total))
            other = np.flatnonzero(ends < 0)
            longer = runs[other] * len(found.distinct) + found.codes[last[other]]
            _, first, number, n = np.unique(longer, return_index=True, return_inverse=True, return_counts=True)
            states[other] = slots + number
            runs, first = states, at[other[first]]
            words = [found.distinct.take(pa.array(found.codes[first + i])) for i in range(size)]
            yield self._rows(found.langs.take(pa.array(found.lang[first])), pc.binary_join_element_wise(*words, " "), np.full(len(n), size), n)

    def totals(self, total: np.ndarray) -> pa.RecordBatch:
        """The phrases that were met, with their counts."""
        seen = np.flatnonzero(total)
        met = self.phrases.take(pa.array(seen))
        return self._rows(met["lang"].combine_chunks(), met["phrase"].combine_chunks(), self.sizes[seen], total[seen])

    def _rows(self, langs: pa.Array, phrases: pa.Array, sizes: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([langs, phrases, pa.array(sizes.astype(np.int32)), pa.array(n)], ["lang", "phrase", "n_words", "n"])


def phrase_counts(docs: DataFrame, known: np.ndarray, common: pa.Table) -> DataFrame:
    """``lang, phrase, n_words, n``: exact counts of the runs of one to four words that ``known`` holds.

    The phrases ``common`` are counted in a trie, which changes nothing but the speed.
    """
    shared = docs.sparkSession.sparkContext.broadcast((known, PhraseTrie(common)))
    short_batches(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, trie = shared.value
        total = np.zeros(len(trie.phrases), np.int64)
        for batch in slices(batches):
            yield from trie.count(tokens(batch), known, total)
        yield trie.totals(total)

    return docs.select("text", "lang").mapInArrow(run, COUNTS).groupBy("lang", "phrase", "n_words").agg(F.sum("n").alias("n"))


def common_phrases(docs: DataFrame, known: np.ndarray, words: int) -> pa.Table:
    """The most frequent phrases in a sample of ``docs``, which have so many ``words``."""
    sample = docs.sample(min(1.0, SAMPLE_WORDS / max(1, words)), seed=1)
    nothing = pa.table({"lang": pa.array([], pa.string()), "phrase": pa.array([], pa.string())})
    counts = phrase_counts(sample, known, nothing)
    return counts.orderBy(F.desc("n"), "n_words").limit(TRIE_PHRASES).select("lang", "phrase").toArrow()


def frequent_phrases(docs: DataFrame, words: DataFrame, least: int) -> DataFrame:
    """``lang, phrase, n_words, n``: all runs of one to four words with at least ``least`` occurrences.

    ``words`` holds the counts of single words by hash, and of all words of each language.
    """
    known = frequent_map(words, least)
    known = frequent_map(hash_counts(docs, (2,), known, 1), least, known)
    known = frequent_map(hash_counts(docs, (3, 4), known, 2), least, known)
    common = common_phrases(docs, known, words.where("lang is not null").agg(F.sum("n")).first()[0] or 0)
    return written(phrase_counts(docs, known, common).where(F.col("n") >= least), "phrase-counts")


def scored(counts: DataFrame) -> DataFrame:
    """``lang, phrase, n_words, a, l, r, score`` of all phrases of several words.

    Cut after k words, a phrase with a occurrences scores a in proportion to those of its two parts, l + r.
    The cut with the lowest score counts, and the smallest k of several.
    """
    phrases = counts.where("n_words > 1").withColumnRenamed("n", "a")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1))).selectExpr(
        "*", "substring_index(phrase, ' ', k) as head", "substring_index(phrase, ' ', k - n_words) as tail"
    )
    part = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    cuts = cuts.join(part("head", "l"), ["lang", "head"]).join(part("tail", "r"), ["lang", "tail"])
    score = F.expr(f"cast({SCORE_SCALE} as decimal(7,0)) * cast(a as decimal(19,0)) div (cast(l as decimal(19,0)) + r)")
    best = cuts.withColumn("score", score).groupBy("lang", "phrase", "n_words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return best.select("lang", "phrase", "n_words", "a", "cut.l", "cut.r", "cut.score")


def covered(counts: DataFrame) -> DataFrame:
    """``lang``, ``phrase`` and ``around``: the most occurrences of a longer phrase that holds it."""
    longer = counts.where("n_words > 2").withColumn("words", F.split("phrase", " "))
    inner = longer.withColumn("size", F.explode(F.sequence(F.lit(2), F.col("n_words") - 1))).withColumn(
        "start", F.explode(F.expr("sequence(1, n_words - size + 1)"))
    )
    return inner.select("lang", F.expr("array_join(slice(words, start, size), ' ')").alias("phrase"), "n").groupBy(
        "lang", "phrase"
    ).agg(F.max("n").alias("around"))


def collocations(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP) -> DataFrame:
    """Each language's ``top`` phrases by score: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are lower-cased (A-Z) and cut at ``.,;:!?`` and line breaks; phrases don't cross cuts, and
    occurrences may overlap. ``a`` counts the phrase, ``l`` and ``r`` its parts at the cut with the lowest
    score, ``n`` all words of the language. Phrases with fewer than ``least`` occurrences are left out, as
    are those which mostly occur inside one longer phrase. Equal scores go to the more frequent phrase, then
    by UTF-8 order. A null language counts as ``und``, a null text as empty. Repeated rows count each time.
    """
    docs = docs.select("text", "lang")
    words = written(hash_counts(docs, (1,)), "word-counts")
    totals = words.where("lang is not null").select("lang", "n")
    counts = frequent_phrases(docs, words, least)
    wide = lambda name: F.col(name).cast("decimal(19,0)")
    kept = scored(counts).join(covered(counts), ["lang", "phrase"], "left").where(
        F.col("around").isNull() | (wide("around") * 100 < wide("a") * COVERED_PERCENT)
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def run_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The first 2000 collocations of every language in ``documents``."""
    return collocations(read_documents(spark, folder))
