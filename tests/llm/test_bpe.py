import base64
import hashlib
import random

import pytest
import regex
import tiktoken

from daymart.llm import bpe
from tests.llm.corpus import frame, odd_rows, random_rows

RANKS = bpe.load_ranks()


def match_by_match(text: str) -> list[int]:
    """Each match of the split pattern encoded by itself."""
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, RANKS.splitlines())}
    whole = tiktoken.Encoding("one", pat_str=r"(?s:.+)", mergeable_ranks=table, special_tokens={})
    return [i for part in regex.findall(bpe.SPLIT_PATTERN, text) for i in whole.encode_ordinary(part)]


@pytest.mark.parametrize("blank", [" ", "\n", " \t　"])
def test_long_texts_match_a_plain_encoding(blank):
    rng = random.Random(3)
    pieces = ["it's", "ab12", " ", "  ", "?!", "\n", "é", "語", blank * 60_000, "x" * 3000]
    for end in ("", "z", blank):
        text = "".join(rng.choices(pieces[:-2], k=60_000)) + blank * 60_000 + "word " + "x" * 3000 + blank * 70_000 + end
        assert bpe.encode_text(text, RANKS).tolist() == match_by_match(text)


def test_two_million_blanks_do_not_fail():
    ids = bpe.encode_text(" " * 2_000_000 + "a", RANKS)
    assert bpe.encodings(RANKS)[0].decode_bytes(ids.tolist()) == b" " * 2_000_000 + b"a"


def test_round_trip(spark):
    rows = odd_rows() + random_rows(20) + random_rows(2)
    tokens = bpe.encode(frame(spark, rows), RANKS)
    texts = sorted(hashlib.sha256((row[1] or "").encode()).hexdigest() for row in rows)
    found = bpe.round_trip_digests(tokens, RANKS).collect()
    assert sorted(row["decoded_sha256"] for row in found) == texts
    ids = {row["doc_id"]: row for row in tokens.collect()}
    for row in found:
        sent = b"".join(i.to_bytes(4, "little") for i in ids[row["doc_id"]]["token_ids"])
        assert row["ids_sha256"] == hashlib.sha256(sent).hexdigest()
        assert row["n_tokens"] == len(ids[row["doc_id"]]["token_ids"])
    decoded = {row["doc_id"]: bytes(row["decoded"]) for row in bpe.decode(tokens, RANKS).collect()}
    assert all(decoded[row[0]] == (row[1] or "").encode() for row in rows)
    assert bpe.round_trip_digests(bpe.encode(frame(spark, []), RANKS), RANKS).count() == 0
