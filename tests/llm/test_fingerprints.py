"""SimHash fingerprints and their components against a plain comparison of all pairs."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from daymart.llm import fingerprints
from tests.llm.corpus import SCHEMA, frame, odd_rows, random_rows, words


def plain_fingerprint(text):
    found = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [found[i : i + 4] for i in range(len(found) - 3)] or ([found] if found else [])
    hashes = [xxhash.xxh64_intdigest(" ".join(run).encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    """The smallest id of each row's component, by walking from print to print."""
    values = np.unique(np.array([p for _, p in prints], np.uint64))
    least = {}
    while len(values):
        reached = todo = values[:1]
        values = values[1:]
        while len(todo):
            near = (np.bitwise_count(values[:, None] ^ todo) <= 4).any(1)
            todo, values = values[near], values[~near]
            reached = np.concatenate([reached, todo])
        ids = [i for i, p in prints if i is not None and np.uint64(p) in reached]
        least |= dict.fromkeys(reached.tolist(), min(ids, default=None))
    return least


def test_fingerprints_and_components(spark):
    rng = random.Random(1)
    rows = random_rows(60, (1, 300)) + odd_rows()
    for i in range(60):
        copy = rows[i][1].split()
        for _ in range(rng.randint(0, 2)):
            copy[rng.randrange(len(copy))] = "other"
        rows.append((100 + i, "  ".join(copy).upper(), "xa", "s", 0))
    rows += rows[:5]
    found = [tuple(row) for row in fingerprints.group_close(frame(spark, rows)).collect()]
    prints = [(row[0], plain_fingerprint(row[1])) for row in rows]
    least = plain_components(prints)
    assert Counter(found) == Counter((i, f"{p:016x}", least[p]) for i, p in prints)
    assert len(set(least.values())) < len(least)


@pytest.mark.parametrize("limit", [1000, 40])
def test_links_of_crowded_buckets(spark, monkeypatch, limit):
    """Clouds of fingerprints around few centres, dealt again where a bucket is too large."""
    monkeypatch.setattr(fingerprints, "BUCKET_ROWS", limit)
    rng = np.random.default_rng(7)
    values = []
    for centre in rng.integers(0, 1 << 63, 4, dtype=np.uint64).tolist():
        for _ in range(250):
            values.append(centre ^ sum(1 << int(bit) for bit in rng.choice(24, rng.integers(0, 7), replace=False)))
    values += rng.integers(0, 1 << 63, 300, dtype=np.uint64).tolist()
    values = sorted(set(values))
    table = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    links = fingerprints.close_links(table).collect()
    least = plain_components([(v, v) for v in values])
    joined = {v: v for v in values}
    for _ in range(30):
        for a, b in links:
            joined[a] = joined[b] = min(joined[a], joined[b])
    assert joined == least


def test_no_fingerprints(spark):
    assert fingerprints.group_close(spark.createDataFrame([], SCHEMA)).count() == 0
