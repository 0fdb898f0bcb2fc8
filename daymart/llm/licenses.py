"""License scan: a positional index over the rarest words of known notices.

Each notice is found by its rarest words: where one of them stands in a text, the notice is laid over
the text there and compared word by word. So many words are looked up that a text which lacks them all
differs too much. A notice counts only if its key phrase stands within it. Fixed phrases are looked up on their own.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymart.llm.texts import Words, read_documents, short_batches, slices, split_words

#: Phrases that carry a label wherever they stand.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Notices by which texts state their license: label, key phrase, wording.
NOTICES = [
    ("mit", "mit license", "released under the mit license"),
    ("mit", "free of charge", "permission is hereby granted free of charge to any person obtaining "
     "a copy of this software and associated documentation files"),
    ("apache-2.0", "apache license", "licensed under the apache license version 2 0"),
    ("gpl-3.0", "public license version 3", "licensed under the gnu general public license version 3"),
    ("gpl-2.0", "public license version 2", "licensed under the gnu general public license version 2"),
    ("lgpl", "lesser general public", "licensed under the gnu lesser general public license"),
    ("bsd", "redistribution and use", "redistribution and use in source and binary forms with or "
     "without modification are permitted provided that the following conditions are met"),
    ("mpl-2.0", "mozilla public license", "subject to the terms of the mozilla public license v 2 0"),
    ("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
    ("isc", "permission to use copy", "permission to use copy modify and or distribute this software "
     "for any purpose with or without fee is hereby granted"),
    ("isc", "permission to use copy", "permission to use copy modify and distribute this software "
     "for any purpose with or without fee is hereby granted"),
    ("lgpl", "gnu lesser general public license", "under the terms of the gnu lesser general public license"),
    ("lgpl", "gnu library general public license", "under the terms of the gnu library general public license"),
    *((f"gpl-{n}.0", f"version {n} of the license", "under the terms of the gnu general public license as "
       f"published by the free software foundation {either}version {n} of the license")
      for n in (2, 3) for either in ("either ", "")),
]
#: Short forms, which must stand in a text word for word.
SHORT_FORMS = {
    "mit": ["under the mit license", "under mit license", "under an mit license", "the mit license mit",
            "mit licensed", "license mit", "license identifier mit"],
    "apache-2.0": ["apache license 2 0", "apache license version 2 0", "apache license v2 0", "apache license v 2 0",
                   "apache 2 0 license", "apache software license 2 0", "license apache 2 0",
                   "license identifier apache 2 0", "under apache 2 0"],
    **{f"gpl-{n}.0": [f"gnu general public license version {n}", f"gnu general public license v{n}",
                      f"gnu general public license v {n}", f"version {n} of the gnu general public license",
                      f"gpl version {n}", f"gpl v{n}", f"gpl v {n}", f"gplv{n}", f"gpl {n} 0"] for n in (2, 3)},
    "lgpl": ["gnu lesser general public license", "gnu library general public license", "lgpl", "lgplv2", "lgplv3"],
    "bsd": ["under the bsd license", "under a bsd license", "bsd 2 clause", "bsd 3 clause", "2 clause bsd",
            "3 clause bsd", "bsd licensed"],
    "mpl-2.0": ["mozilla public license 2 0", "mozilla public license version 2 0", "mozilla public license v 2 0",
                "mozilla public license v2 0", "mpl 2 0"],
    "cc-by-nc": ["cc by nc", "creative commons attribution noncommercial", "creative commons attribution non commercial"],
    "cc-by-sa": ["cc by sa", "creative commons attribution sharealike", "creative commons attribution share alike"],
    "isc": ["under the isc license", "isc licensed", "license identifier isc"],
}
NOTICES += [(label, form, form) for label, forms in SHORT_FORMS.items() for form in forms]
MIN_SHARE = 0.8
#: Lower-cases A-Z and turns every other ASCII character that is not a letter or digit into a blank.
WORD_BYTES = bytes(
    c if c > 127 or chr(c).isalnum() and not chr(c).isupper() else c + 32 if chr(c).isupper() else 32
    for c in range(256)
)
VOCABULARY = sorted({word for phrase in PHRASES for word in phrase.split()}
                    | {word for _, _, text in NOTICES for word in text.split()})


def _numbers(phrase: str) -> list[int]:
    return [VOCABULARY.index(word) for word in phrase.split()]


def license_words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """All words of the texts, and for each its number in ``VOCABULARY``, or -1."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = (texts.buffers()[2] or b"")[offsets[0] : offsets[-1]]
    plain = pa.StringArray.from_buffers(
        len(texts),
        pa.py_buffer(offsets - offsets[0]),
        pa.py_buffer(bytes(data).translate(WORD_BYTES)),
    )
    words = split_words(plain)
    number = pc.fill_null(pc.index_in(words.distinct, value_set=pa.array(VOCABULARY)), -1)
    return words, number.to_numpy(zero_copy_only=False)[words.codes]


def places(numbers: np.ndarray, owner: np.ndarray, phrase: list[int]) -> np.ndarray:
    """Where the words of a phrase stand one after another in the same text."""
    n = max(0, len(numbers) - len(phrase) + 1)
    found = owner[:n] == owner[len(phrase) - 1 :][:n]
    for i, word in enumerate(phrase):
        found &= numbers[i : i + n] == word
    return np.flatnonzero(found)


def rarity(docs: DataFrame) -> dict[str, float]:
    """Inverse document frequency of every license word over all texts."""

    short_batches(docs)
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, documents = np.zeros(len(VOCABULARY), np.int64), 0
        for batch in slices(batches):
            words, numbers = license_words(pc.fill_null(batch.column("text"), ""))
            known = numbers >= 0
            pairs = np.unique(words.text_of_word()[known] * len(VOCABULARY) + numbers[known])
            total += np.bincount(pairs % len(VOCABULARY), minlength=len(VOCABULARY))
            documents += len(batch)
        yield pa.record_batch([pa.array([*VOCABULARY, None]), pa.array([*total, documents])], ["word", "n"])

    counted = docs.select("text").mapInArrow(count, "word string, n long").groupBy("word")
    counts = {row["word"]: row["n"] for row in counted.agg(F.sum("n").alias("n")).collect()}
    documents = counts.pop(None, 0)
    return {word: float(np.log((1 + documents) / (1 + counts.get(word, 0)))) for word in VOCABULARY}


def index_of_rare_words(idf: dict[str, float]) -> list[list[int]]:
    """For each notice, where its rarest words stand in it: one more than a text may lack."""
    chosen = []
    for _, key, text in NOTICES:
        words = text.split()
        order = sorted(range(len(words)), key=lambda i: (-idf[words[i]], i))
        lacking = 0 if key == text else int(len(words) * (1 - MIN_SHARE) + 1e-9)
        chosen.append(sorted(order[: lacking + 1]))
    return chosen


def scan(docs: DataFrame, idf: dict[str, float]) -> DataFrame:
    """License labels of every whole text.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of fixed phrases), ``first_word`` and
    ``last_word`` (their smallest and largest start, else null), ``base_labels``, ``labels`` (also
    those of notices; both sorted and joined by commas) and ``score``: the best share of a notice's
    words found in place, 1 for a fixed phrase, 0 without a label. A null text counts as empty. One
    row per input row; other columns are left out.
    """
    rare = index_of_rare_words(idf)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, numbers = license_words(pc.fill_null(batch.column("text"), ""))
            yield _scanned(batch.column("doc_id"), words, numbers, rare)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run,
        f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long, "
        "base_labels string, labels string, score double",
    )


def _scanned(ids: pa.Array, words: Words, numbers: np.ndarray, rare: list[list[int]]) -> pa.RecordBatch:
    n, owner = len(ids), words.text_of_word()
    begin = words.ends - words.counts
    base: list[set[str]] = [set() for _ in range(n)]
    more: list[set[str]] = [set() for _ in range(n)]
    score, n_base = np.zeros(n), np.zeros(n, np.int64)
    first, last = np.full(n, len(owner)), np.full(n, -1)
    for phrase, label in PHRASES.items():
        at = places(numbers, owner, _numbers(phrase))
        texts, at = owner[at], at - begin[owner[at]]
        n_base += np.bincount(texts, minlength=n)
        np.minimum.at(first, texts, at)
        np.maximum.at(last, texts, at)
        score[texts] = 1.0
        for text in np.unique(texts):
            base[text].add(label)
    stands = functools.cache(lambda word: np.flatnonzero(numbers == word))
    for (label, key, notice), postings in zip(NOTICES, rare):
        wording = np.array(_numbers(notice))
        hits = [stands(wording[place]) for place in postings]
        starts = np.concatenate([at - place for at, place in zip(hits, postings)])
        starts, one = np.unique(starts, return_index=True)
        if not len(starts):
            continue
        text = owner[np.concatenate(hits)[one]]
        spots = starts[:, None] + np.arange(len(wording))
        inside = (spots >= begin[text][:, None]) & (spots < words.ends[text][:, None])
        same = inside & (numbers[np.clip(spots, 0, len(numbers) - 1)] == wording)
        at = places(wording, np.zeros(len(wording)), _numbers(key))[0]
        found = same[:, at : at + len(key.split())].all(1)
        text, share = text[found], same[found].mean(1)
        for i, part in zip(text, share):
            if part >= MIN_SHARE:
                more[i].add(label)
                score[i] = max(score[i], part)
    none = last < 0
    columns = [ids, pa.array(words.counts), pa.array(n_base), pa.array(first, mask=none), pa.array(last, mask=none)]
    columns += [pa.array([",".join(sorted(x)) for x in base], pa.string())]
    columns += [pa.array([",".join(sorted(x | y)) for x, y in zip(base, more)], pa.string()), pa.array(score)]
    names = "doc_id n_words n_base first_word last_word base_labels labels score".split()
    return pa.record_batch(columns, names)


def run_license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Weigh license words by their rarity over all documents, then scan every document."""
    docs = read_documents(spark, folder)
    return scan(docs, rarity(docs))
