"""Token counts under a unigram tokenizer, without writing the tokens.

A word's best segmentation is found by dynamic programming over its characters. Words that begin
alike share that work: distinct words are walked in sorted order, which is a depth-first walk of
their trie, and scores are computed once for each of its nodes.
"""

from __future__ import annotations

import functools
import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from daymart.llm.texts import read_documents, short_batches, slices, split_words

MODEL_FILE = "piece_bpe_32k.model"
#: Stands before every word, as the vocabulary's pieces have it.
WORD_START = "▁"


def load_pieces(path: str | None = None) -> bytes:
    """A SentencePiece model's bytes; by default ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


@functools.lru_cache(maxsize=2)
def piece_scores(model: bytes) -> tuple[dict[str, float], float]:
    """Log probability of each piece, and of a byte that stands for part of an unknown character.

    The vocabulary is ordered from frequent to rare pieces, so a piece's probability is taken from
    its place by Zipf's law; bytes are as rare as the last piece.
    """
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids = range(pieces.get_piece_size())
    plain = [i for i in ids if not (pieces.is_byte(i) or pieces.is_control(i) or pieces.is_unknown(i))]
    total = math.log(sum(1 / (place + 1) for place in range(len(plain) + 1)))
    scores = {pieces.id_to_piece(i): -math.log(place + 1) - total for place, i in enumerate(plain)}
    return scores, -math.log(len(plain) + 1) - total


def count_tokens(words: list[str], scores: dict[str, float], byte_score: float) -> tuple[np.ndarray, np.ndarray]:
    """Tokens in the likeliest segmentation of each word, and its log probability.

    Of equally likely segmentations the one with fewer tokens counts.
    """
    longest = max(map(len, scores), default=1)
    tokens, chances = np.zeros(len(words), np.int64), np.zeros(len(words))
    best: list[tuple[float, int]] = [(0.0, 0)]  # by length of the prefix: score, tokens negated
    before = ""
    for index in sorted(range(len(words)), key=words.__getitem__):
        word = words[index]
        shared = len(os.path.commonprefix((before, word)))
        del best[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            size = len(word[end - 1].encode())
            score, count = best[end - 1]
            top = (score + size * byte_score, count - size)
            for start in range(max(0, end - longest), end):
                piece = scores.get(word[start:end])
                if piece is not None:
                    score, count = best[start]
                    if (found := (score + piece, count - 1)) > top:
                        top = found
            best.append(top)
        chances[index], tokens[index] = best[-1][0], -best[-1][1]
        before = word
    return tokens, chances


def count(docs: DataFrame, model: bytes) -> DataFrame:
    """Token counts of every whole text: ``doc_id``, ``n_words``, ``n_tokens``, ``log_prob``.

    Words are split at white space and may not share a token. A null or empty text has no tokens.
    One row per input row; other columns are left out.
    """
    short_batches(docs)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores, byte_score = piece_scores(shared.value)
        for batch in slices(batches, limit=64 << 20):
            words = split_words(batch.column("text"))
            distinct = [WORD_START + word for word in words.distinct.to_pylist()]
            sums = []
            for values in count_tokens(distinct, scores, byte_score):
                total = np.concatenate([[0], np.cumsum(values[words.codes])])
                sums.append(pa.array(total[words.ends] - total[words.ends - words.counts]))
            columns = [batch.column("doc_id"), pa.array(words.counts), *sums]
            yield pa.record_batch(columns, ["doc_id", "n_words", "n_tokens", "log_prob"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_words long, n_tokens long, log_prob double"
    )


def run_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens of every document."""
    return count(read_documents(spark, folder), load_pieces())
