"""Quality rules, boosted trees, license scans, token counts and language identification."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from daymart.llm import languages, licenses, quality, token_counts, trees
from tests.llm.corpus import frame, odd_rows, prose, random_rows, words


def plain_counts(text):
    found, lines = words(text), [x for x in (text or "").split("\n") if words(x)]
    runs = Counter(tuple(found[i : i + 3]) for i in range(len(found) - 2))
    covered = {i + k for i in range(len(found) - 2) if runs[tuple(found[i : i + 3])] > 1 for k in range(3)}
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def test_quality_counts_and_verdicts(spark):
    rng = random.Random(1)
    rows = odd_rows() + random_rows(60)
    for i in range(60, 120):  # made up: shouting, symbols and repeated lines
        text = "\n".join(["|".join(prose(rng, 5)) + " ## !!", " ".join(prose(rng, 40)).upper() + "!!", "same line"] * 2)
        rows.append((i, text, "xa", "s1", len(text)))
    docs = frame(spark, rows)
    labels = spark.createDataFrame([(i, int(i < 60), 0) for i in range(0, 120, 2)], "doc_id long, quality int, toxic int")
    model = quality.fit(docs, labels)
    found = quality.score(docs, model).collect()
    assert len(found) == len(rows)
    texts = {row[0]: row[1] for row in rows}
    for row in found:
        counts = plain_counts(texts[row["doc_id"]])
        assert tuple(row[name] for name in quality.COUNTS) == counts
        assert row["base_failed"] == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
        assert not (row["base_failed"] and row["kept"])
        if row["doc_id"] is not None and row["doc_id"] < 120:
            assert row["kept"] == (row["doc_id"] < 60)
    kept = quality.keep_good(docs, model)
    assert kept.columns == docs.columns and kept.count() == sum(row["kept"] for row in found)
    assert quality.fit(docs, labels.limit(0)).probability(np.zeros((1, 7)))[0] > 0.5
    assert quality.score(docs.limit(0), model).count() == 0


def test_trees_are_monotonic_and_learn():
    rng = np.random.default_rng(2)
    rows = rng.random((3000, 3))
    labels = (rng.random(3000) < 0.2 + 0.6 * rows[:, 0] * (1 - rows[:, 1])).astype(float)
    model = trees.fit(rows, labels, np.array([1, -1, 0]))
    for feature, sign in ((0, 1), (1, -1)):
        grid = np.repeat(rows[:200], 50, 0)
        grid[:, feature] = np.tile(np.linspace(0, 1, 50), 200)
        steps = np.diff(model.probability(grid).reshape(200, 50), axis=1) * sign
        assert steps.min() >= -1e-12 and steps.max() > 0.01
    free = trees.fit(rows, (np.abs(rows[:, 2] - 0.5) < 0.2).astype(float), np.zeros(3))
    assert ((free.probability(rows) > 0.5) == (np.abs(rows[:, 2] - 0.5) < 0.2)).mean() > 0.97


def test_license_scan(spark):
    texts = [
        "some code\nLicensed under the Apache License, Version 2.0.",
        "CC-BY cc by-CC BY", "Licensed under CC BY-NC 4.0.", "all rights RESERVED é all rights reserved2",
        "GNU General Public License", "apache the license version under", "mit license", None, "",
        "This work is licensed under the GNU General Public License, version 3.",
    ]
    rows = [(i, text, None, None, None) for i, text in enumerate(texts)] + odd_rows()[5:]
    docs = frame(spark, rows)
    found = {row["doc_id"]: row for row in licenses.scan(docs, licenses.rarity(docs)).collect()}
    for doc_id, text, *_ in rows:
        plain = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(plain))
                  if plain[i : i + len(phrase.split())] == phrase.split()]
        row, starts = found[doc_id], [i for i, _ in places]
        assert (row["n_words"], row["n_base"]) == (len(plain), len(places))
        assert (row["first_word"], row["last_word"]) == (min(starts, default=None), max(starts, default=None))
        assert row["base_labels"] == ",".join(sorted({label for _, label in places}))
    labels = [found[i]["labels"] for i in range(len(texts))]
    assert labels == ["apache-2.0", "cc-by", "cc-by,cc-by-nc", "reserved", "gpl", "", "", "", "", "gpl,gpl-3.0"]
    assert licenses.scan(docs.limit(0), licenses.rarity(docs.limit(0))).count() == 0


def test_standard_headers_and_short_forms(spark):
    header = ("you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published "
              "by the Free Software Foundation, either version {} of the License, or (at your option) any later version")
    expected = {
        header.format("", 3): "gpl,gpl-3.0", header.format("", 2): "gpl,gpl-2.0", header.format("Lesser ", 3): "gpl,lgpl",
        "distributed under the Apache License 2.0": "apache-2.0", "GNU Lesser General Public License version 3": "gpl,lgpl",
        "an Apache 2.0.52 server": "", "Code is under the MIT license.": "mit", "BSD-3-Clause": "bsd",
        # Made up: three rare words of the notice are misspelt.
        "Redistributoin and use in source and binary forms": "",
        "Permission is hereby granted, free of charge, to any persn obtaning a copy of this software and "
        "asociated documentation files": "mit",
    }
    docs = frame(spark, [(i, text, None, None, None) for i, text in enumerate(expected)])
    found = {row["doc_id"]: row["labels"] for row in licenses.scan(docs, licenses.rarity(docs)).collect()}
    assert [found[i] for i in range(len(expected))] == list(expected.values())


def best_split(word, scores, byte_score):
    """Score and tokens of the best of all ways to cut a word."""
    ways = []
    for k in range(len(word)):
        for cuts in combinations(range(1, len(word)), k):
            parts = [word[a:b] for a, b in zip((0, *cuts), (*cuts, len(word)))]
            if all(part in scores or len(part) == 1 for part in parts):
                size = lambda part: 1 if part in scores else len(part.encode())
                ways.append((sum(scores.get(p, size(p) * byte_score) for p in parts), -sum(map(size, parts))))
    return max(ways)


def test_token_counts(spark):
    model = token_counts.load_pieces()
    scores, byte_score = token_counts.piece_scores(model)
    some = ["▁the", "▁then", "▁thenx", "▁", "▁漢é語", "▁international", "▁\x01a", "▁the"]
    tokens, chances = token_counts.count_tokens(some, scores, byte_score)
    for word, count, chance in zip(some, tokens, chances):
        best = best_split(word, scores, byte_score)
        assert chance == pytest.approx(best[0]) and count == -best[1]
    rows = odd_rows() + random_rows(10)
    for row, text in zip(token_counts.count(frame(spark, rows), model).collect(), [row[1] for row in rows]):
        single = token_counts.count_tokens(["▁" + word for word in words(text)], scores, byte_score)[0]
        assert (row["n_words"], row["n_tokens"]) == (len(words(text)), single.sum())


def test_language_identification(spark):
    docs = frame(spark, odd_rows() + random_rows(200, (3, 30)))
    held_out = languages.in_fold(3, 1)
    model = languages.fit(docs.where(~held_out))
    found = languages.predict(docs, model).join(docs.select("doc_id", "lang", held_out.alias("new")), "doc_id").collect()
    new = [row for row in found if row["new"] and row["doc_id"] < 9000]
    assert len(new) > 40 and sum(row["lang"] == row["lang_pred"] for row in new) / len(new) > 0.97
    by_id = {row["doc_id"]: row for row in found}
    assert all(by_id[i]["lang_pred"] == "und" and by_id[i]["score"] == 0 for i in (9001, 9002, 9003, 9006))
    assert all(0 <= row["score"] <= 1 for row in found)
    untaught = languages.fit(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {row["lang_pred"] for row in languages.predict(docs, untaught).collect()} == {"und"}
