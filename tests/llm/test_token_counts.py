"""Piece counts against plain greedy longest-first matching."""

import random
import re

import pytest
from pyspark.sql import functions as F

from brisa.llm.token_counts import PieceCounter, byte_pieces, document_token_counts, token_counts
from brisa.llm.tokens import tokenizer_file

WORD = re.compile(b"[^\x20\x09-\x0D]+")


def greedy(text, pieces):
    words = WORD.findall((text or "").encode())
    longest, total = max(map(len, pieces)), 0
    for word in words:
        rest = b" " + word
        while rest:
            size = next(n for n in range(min(longest, len(rest)), 0, -1) if rest[:n] in pieces)
            rest, total = rest[size:], total + 1
    return len(words), total


def test_matches_greedy_matching(spark):
    rng = random.Random(1)
    pieces = {bytes([b]) for b in range(256)} | {
        b"".join(rng.choice([b" ", b"a", b"b", b"c", "é".encode()]) for _ in range(rng.randrange(2, 9))) for _ in range(300)}
    docs = [(i, "".join(rng.choice("aaabbcé \n") for _ in range(rng.randrange(200)))) for i in range(200)]
    docs += [(900, None), (901, ""), (902, "abc" * 5000), (903, "Abc abc ABC")]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    assert {r.doc_id: tuple(r)[1:] for r in token_counts(df, pieces).collect()} == {i: greedy(t, pieces) for i, t in docs}
    assert token_counts(df.where(F.lit(False)), pieces).count() == 0


def test_real_vocabulary(spark, sf0001):
    pieces = set(byte_pieces(tokenizer_file()))
    texts = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").limit(20).collect()
    found = {r.doc_id: (r.n_words, r.n_tokens) for r in document_token_counts(spark, sf0001).collect()}
    assert all(found[r.doc_id] == greedy(r.text, pieces) for r in texts)


def test_vocabulary_without_single_bytes_is_refused():
    with pytest.raises(ValueError):
        PieceCounter.build([b"ab"])
