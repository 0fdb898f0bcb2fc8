"""Near-duplicate groups, repeated passages and the pipeline."""

import functools
import random

import pytest
from pyspark.sql import DataFrame

from daymart.llm import components, near_duplicates, repeats
from daymart.llm.texts import read_documents
from tests.llm.corpus import frame, odd_rows, prose, random_rows, words


def runs_of_five(text):
    found = words(text)
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def plain_groups(texts):
    """Chains of texts whose sets of five-word runs are at least 0.8 alike, by comparing all pairs."""
    group, sets = list(range(len(texts))), [runs_of_five(text) for text in texts]
    for i in range(len(texts)):
        for j in range(i):
            union = len(sets[i] | sets[j])
            if union and len(sets[i] & sets[j]) >= 0.8 * union and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if x == old else x for x in group]
    return group


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(4)
    texts = [row[1] for row in random_rows(40)]
    passage = " ".join(prose(rng, 80))
    texts += [f"{passage} {' '.join(prose(rng, 60))}" for _ in range(15)]  # alike in part only
    for base in range(12):
        for edits in range(base % 4 + 1):
            copy = words(texts[base])
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "edited"
            texts.append("  ".join(copy))
    texts += ["short one", "short  one", "short two", None, "", " "]
    rng.shuffle(texts)
    docs = frame(spark, [(i, text, None, None, None) for i, text in enumerate(texts)])
    found = {row["doc_id"]: row["group_id"] for row in near_duplicates.group_duplicates(docs).collect()}
    assert [found[i] for i in range(len(texts))] == plain_groups(texts)
    kept = near_duplicates.keep_one_of_each(docs.union(docs))
    assert kept.columns == docs.columns
    assert len({row["doc_id"] for row in kept.collect()}) == kept.count() == len(set(found.values()))


def test_copies_alike_only_through_their_original(spark):
    rng = random.Random(12)
    original = prose(rng, 400)
    texts = [" ".join(original)]
    for i in range(60):
        copy = list(original)
        for place in range(i % 50, 400, 50):  # 0.81 like the original, 0.67 like another copy
            copy[place] = f"edit{i}"
        texts.append(" ".join(copy))
    assert len(set(plain_groups(texts))) == 1 and len(set(plain_groups(texts[1:]))) > 20
    docs = frame(spark, [(i, text, None, None, None) for i, text in enumerate(texts)])
    groups = near_duplicates.group_duplicates(docs)
    assert groups.where("group_id = 0 and group_size = 61").count() == 61


def test_pairs_inside_one_template(spark):
    rng = random.Random(3)
    form, texts = prose(rng, 330), []
    for i in range(400):
        filled = form + [f"{word}{i}" for word in prose(rng, 60)]  # 0.74 like any other filled form
        copy = list(filled)
        for place in rng.sample(range(0, 390, 10), 7):  # 0.83 like the text it was made from
            copy[place] = f"edit{i}"
        texts += [" ".join(filled), " ".join(copy)]
    docs = frame(spark, [(i, text, None, None, None) for i, text in enumerate(texts)])
    found = {row["doc_id"]: row["group_id"] for row in near_duplicates.group_duplicates(docs).collect()}
    assert found == {i: i - i % 2 for i in range(len(texts))}


def test_near_duplicates_of_odd_rows(spark):
    docs = frame(spark, odd_rows() * 2)
    assert near_duplicates.group_duplicates(docs).count() == 2 * len(odd_rows())
    assert near_duplicates.group_duplicates(docs.limit(0)).count() == 0
    assert near_duplicates.keep_one_of_each(docs).count() == len(odd_rows())


def test_components(spark):
    rng = random.Random(6)
    pairs = [(i, i + 1) for i in range(100, 140)] + [(rng.randrange(60), rng.randrange(60)) for _ in range(40)]
    pairs += [(500, i) for i in range(501, 540)]
    group = {x: x for pair in pairs for x in pair}
    for _ in pairs:
        for a, b in pairs:
            group[a] = group[b] = min(group[a], group[b])
    found = components.components(spark.createDataFrame(pairs, "a long, b long")).collect()
    alone = {a for a, b in pairs if a == b}
    assert len(found) == len({row["node"] for row in found})
    assert all(row["component"] == group[row["node"]] for row in found)
    assert {x for x in group if x not in alone} <= {row["node"] for row in found} | alone


def plain_removal(rows):
    """Words left of each document, by looking every window up among all earlier documents."""
    first, out = {}, {}
    for doc_id, text, *_ in rows:
        found = words(text)
        for i in range(len(found) - 49):
            window = tuple(found[i : i + 50])
            first[window] = min(first.get(window, doc_id), doc_id)
    for doc_id, text, *_ in rows:
        found = words(text)
        gone = {i + k for i in range(len(found) - 49) if first[tuple(found[i : i + 50])] < doc_id for k in range(50)}
        out[doc_id] = [word for i, word in enumerate(found) if i not in gone]
    return out


def repeating_rows():
    rng = random.Random(8)
    rows = random_rows(30, (20, 150))
    passages = [prose(rng, n) for n in (49, 50, 51, 120)]
    for i in range(30, 70):
        found = prose(rng, rng.randint(0, 90))
        for passage in rng.sample(passages, rng.randint(0, 3)):
            at = rng.randint(0, len(found))
            begin = rng.randint(0, 3)
            found[at:at] = passage[begin:]
        rows.append((i, "\n ".join(found), "xa", "s1", 0))
    rows += [(70 + i, rows[i][1], "xa", "s2", 0) for i in range(10)]
    rows += [(80, "same " * 300, "xa", "s2", 0), (81, "same " * 120 + "end", "xa", "s2", 0)]
    rng.shuffle(rows)
    return rows


def test_repeated_passages_match_all_windows(spark):
    rows = repeating_rows()
    docs = frame(spark, rows)
    expected = plain_removal(rows)
    assert sum(len(words(row[1])) for row in rows) > sum(map(len, expected.values())) + 1000
    found = repeats.remove_repeats(docs).collect()
    assert {row["doc_id"]: words(row["text"]) for row in found} == expected
    assert all(row["n_words"] - row["n_removed"] == len(expected[row["doc_id"]]) for row in found)
    left = repeats.without_repeats(docs)
    assert left.columns == docs.columns
    assert {row["doc_id"] for row in left.collect()} == {i for i, text in expected.items() if text}


def test_repeated_passages_of_odd_rows(spark):
    docs = frame(spark, odd_rows() * 2)
    assert repeats.digests(repeats.remove_repeats(docs)).count() == 2 * len(odd_rows())
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_pipeline(spark, small_root):
    pipeline = pytest.importorskip("corpus_pipeline")
    docs, sizes = read_documents(spark, small_root).limit(300).cache(), []
    columns = docs.columns
    for _, stage in pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_root).cache()
        assert docs.columns == columns
        sizes.append(docs.count())
    assert 300 > sizes[0] > sizes[1] >= sizes[2] > 100
    tokens = pipeline.STAGES[-1][1](spark, docs, small_root)
    assert tokens.count() == sizes[3] and tokens.where("n_tokens = 0").count() == 0


def test_token_ids_keep_the_training_order(spark, tmp_path):
    pipeline = pytest.importorskip("corpus_pipeline")
    rows = random_rows(63)
    parts = [frame(spark, rows[2**i - 1 : 2 ** (i + 1) - 1]).coalesce(1) for i in range(6)]  # later files are larger
    docs = functools.reduce(DataFrame.union, parts)
    docs.write.parquet(f"{tmp_path}/mixed")
    tokens = pipeline.STAGES[-1][1](spark, spark.read.parquet(f"{tmp_path}/mixed"), "")
    found = [(row["position"], row["doc_id"]) for row in tokens.orderBy("position").collect()]
    assert found == [(i, i) for i in range(63)]
