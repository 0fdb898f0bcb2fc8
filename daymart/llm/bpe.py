"""Byte-level BPE encoding and decoding of whole texts, with ranks from a local file."""

from __future__ import annotations

import base64
import functools
import hashlib
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from daymart.llm.texts import read_documents, short_batches, slices

#: How the vocabulary's authors split a text before merging bytes; merges never cross a match.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
RANK_FILE = "byte_bpe_50k.tiktoken"
#: Texts longer than this many characters are encoded in parts.
PART_CHARS = 1 << 17
#: A space after a letter or digit always begins a new match of the split pattern.
BOUNDARY = regex.compile(r"(?<=[\p{L}\p{N}]) ")
#: Runs of white space this long exhaust the pattern's backtracking; they are cut out by hand.
LONG_BLANK = regex.compile(r"\s{50000,}")


def load_ranks(path: str | None = None) -> bytes:
    """The rank file's bytes; by default ``byte_bpe_50k.tiktoken`` in folder ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


@functools.lru_cache(maxsize=2)
def encodings(ranks: bytes) -> tuple[tiktoken.Encoding, tiktoken.Encoding]:
    """An encoding that splits by the pattern, and one that takes a whole string as one match."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}

    def build(name: str, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=table, special_tokens={})

    return build("split", SPLIT_PATTERN), build("whole", r"(?s:.+)")


def parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """Cut a long text where a match of the split pattern is sure to begin."""
    start = 0
    while len(text) - start > size and (cut := BOUNDARY.search(text, start + size)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encode_text(text: str, ranks: bytes) -> np.ndarray:
    """Token ids of one text, equal to encoding each match of the split pattern by itself."""
    split, whole = encodings(ranks)
    if len(text) <= PART_CHARS:
        return np.array(split.encode_ordinary(text), np.uint32)
    ids: list[int] = []
    start = 0
    for blank in LONG_BLANK.finditer(text):
        for part in parts(text[start : blank.start()]):
            ids += split.encode_ordinary(part)
        # The last blank of a run belongs to what follows it, if anything does.
        start = blank.end() - (blank.end() < len(text))
        ids += whole.encode_ordinary(text[blank.start() : start])
    for part in parts(text[start:]):
        ids += split.encode_ordinary(part)
    return np.array(ids, np.uint32)


def encode(docs: DataFrame, ranks: bytes, keep: tuple[str, ...] = ()) -> DataFrame:
    """Token ids of every text: ``doc_id``, ``n_tokens``, ``token_ids`` and the columns in ``keep``.

    One row per input row, in the input's order. A null or empty text has no tokens. A null
    ``doc_id`` stays null, and repeated rows are each encoded. Other columns are left out.
    """
    short_batches(docs)
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids = [encode_text(text or "", shared.value) for text in batch.column("text").to_pylist()]
            counts = np.array([len(x) for x in ids], np.int64)
            ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            flat = np.concatenate([*ids, np.empty(0, np.uint32)]).astype(np.int32)
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(counts), pa.ListArray.from_arrays(ends, flat),
                 *map(batch.column, keep)],
                ["doc_id", "n_tokens", "token_ids", *keep],
            )

    kind = lambda name: docs.schema[name].dataType.simpleString()
    kept = "".join(f", {name} {kind(name)}" for name in keep)
    return docs.select("doc_id", "text", *keep).mapInArrow(
        run, f"doc_id {kind('doc_id')}, n_tokens long, token_ids array<int>{kept}"
    )


def _map_tokens(
    tokens: DataFrame, ranks: bytes, column: str, convert: Callable[[np.ndarray, bytes], list]
) -> DataFrame:
    shared = tokens.sparkSession.sparkContext.broadcast(ranks)
    schema = tokens.select("doc_id", "n_tokens").schema.add("x", "string")
    kinds = {"decoded": "decoded binary", "digests": "ids_sha256 string, decoded_sha256 string"}
    names = [part.split()[0] for part in kinds[column].split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("token_ids")
            flat = lists.flatten().to_numpy(zero_copy_only=False)
            sizes = pa.compute.fill_null(pa.compute.list_value_length(lists), 0)
            ends = np.cumsum(sizes.to_numpy(zero_copy_only=False))
            rows = [convert(flat[a:b], shared.value) for a, b in zip([0, *ends], ends)]
            columns = [pa.array(x) for x in zip(*rows)]
            yield pa.record_batch(
                [batch.column("doc_id"), batch.column("n_tokens"), *columns],
                ["doc_id", "n_tokens", *names],
            )

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields[:2])
    return tokens.select("doc_id", "n_tokens", "token_ids").mapInArrow(run, f"{fields}, {kinds[column]}")


def decode(tokens: DataFrame, ranks: bytes) -> DataFrame:
    """The bytes that each row's ``token_ids`` stand for: ``doc_id``, ``n_tokens``, ``decoded``.

    Bytes, not text: a cut-off token list may end inside a character. A null list gives no bytes.
    """
    return _map_tokens(
        tokens, ranks, "decoded", lambda ids, r: [encodings(r)[0].decode_bytes(ids.tolist())]
    )


def round_trip_digests(tokens: DataFrame, ranks: bytes) -> DataFrame:
    """SHA-256 of each row's ids (as little-endian 32-bit integers) and of the bytes they decode to.

    Comparing the second with the SHA-256 of the text proves that the encoding loses nothing.
    """

    def digests(ids: np.ndarray, ranks: bytes) -> list[str]:
        decoded = encodings(ranks)[0].decode_bytes(ids.tolist())
        return [hashlib.sha256(x).hexdigest() for x in (ids.astype("<u4").tobytes(), decoded)]

    return _map_tokens(tokens, ranks, "digests", digests)


def run_token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode it again, and return the digests of both."""
    ranks = load_ranks()
    return round_trip_digests(encode(read_documents(spark, folder), ranks), ranks)
