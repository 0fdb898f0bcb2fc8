"""Collocations against a plain count of all phrases."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from daymart.llm import phrases
from tests.llm.corpus import SCHEMA, frame, odd_rows


def plain_collocations(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = set()
    for lang, found in counts.items():
        kept = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        around = Counter()
        for p, a in kept.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    around[p[i : i + size]] = max(around[p[i : i + size]], a)
        rows = []
        for p, a in kept.items():
            if 100 * around[p] < 80 * a:
                cuts = [(2_000_000 * a // (found[p[:k]] + found[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                rows.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return out


def made_up_rows(count):
    """Few words, so that phrases repeat, with fixed phrases, repeats in a row and all kinds of cuts."""
    rng = random.Random(3)
    vocabulary = [*"abcdefgh", "Éa", "ß", "", "x\x00y", "ﬁ"]
    fixed = ["new york city", "New York", "q q q q q", "one, two", "a.b", "of\tthe", "end\x0bstart", "😀 hi", "hi 😀 hi 😀"]
    rows = []
    for i in range(count):
        words = [rng.choice(fixed if rng.random() < 0.3 else vocabulary) for _ in range(rng.randint(0, 60))]
        rows.append((i, rng.choice([" ", " ", "  ", " ; "]).join(words), rng.choice(["xa", "xb", None]), "s", 0))
    return rows


@pytest.mark.parametrize("per_trie, map_bits", [(1_000_000, 26), (300, 14)])
def test_collocations_match_plain_counts(spark, monkeypatch, per_trie, map_bits):
    monkeypatch.setattr(phrases, "TRIE_PHRASES", per_trie)
    monkeypatch.setattr(phrases, "MAP_BITS", map_bits)
    rows = made_up_rows(1500) + odd_rows()
    rows += rows[:20]
    found = phrases.collocations(frame(spark, rows), top=25)
    expected = plain_collocations(rows, 30, 25)
    assert len(expected) > 50
    assert {tuple(row) for row in found.collect()} == expected


def test_more_phrases_need_no_more_tries(spark, monkeypatch):
    built, build = [], phrases.Trie.__init__

    def noted(trie, sequences):
        built.append(len(sequences))
        build(trie, sequences)

    monkeypatch.setattr(phrases.Trie, "__init__", noted)
    monkeypatch.setattr(phrases, "TRIE_PHRASES", 40)
    rows = made_up_rows(300)
    found = phrases.collocations(frame(spark, rows), 5, 500)
    assert {tuple(row) for row in found.collect()} == plain_collocations(rows, 5, 500)
    assert found.count() > 200 and len(built) <= 2 and max(built) <= 40


def test_no_collocations(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert phrases.collocations(frame(spark, odd_rows()[:5])).count() == 0


def test_trie_finds_only_its_sequences():
    rng = np.random.default_rng(2)
    sequences = np.unique(rng.integers(1, 40, (3000, 3)) * (np.arange(3) < rng.integers(1, 4, 3000)[:, None]), axis=0)
    trie = phrases.Trie(sequences)
    known = {tuple(row[row > 0]): i for i, row in enumerate(sequences)}
    for size in (1, 2, 3):
        asked = rng.integers(0, 40, (5000, size))
        states = np.zeros(len(asked), np.int64)
        for column in asked.T:
            states = np.where(states >= 0, trie.step(np.maximum(states, 0), column), -1)
        ends = np.where(states >= 0, trie.ends[states], -1)
        assert ends.tolist() == [known.get(tuple(row), -1) for row in asked.tolist()]
