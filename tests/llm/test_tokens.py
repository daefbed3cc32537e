"""Encoding, packing and token files against the tokenizer itself."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from brisa.llm.blocks import text_blocks
from brisa.llm.packing import pack
from brisa.llm.token_files import read_token_files, token_file_digest, write_token_files
from brisa.llm.tokens import Encoder, tokenizer_file

ODD = ["", " ", "\n", "a  b", "x \n y", "x\ny", "x\n\ny", " lead", "trail ", "tab\there", "\r\n", "a\r\nb", "it's 's", "é\u0085 b",
       "12 3.4", "a b c", "\nfirst", "last\n", "don't\nstop, now.\nGo", "emoji \U0001f600 x", "w" * 5000, "a b " * 9000]


@pytest.fixture(scope="module")
def plain():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_encoder_agrees_with_tokenizer(plain):
    with open(tokenizer_file(), encoding="utf-8") as file:
        encoder = Encoder(file.read())
    rng = random.Random(4)
    texts = ODD + ["".join(rng.choice(["a", "É", " ", "\n", ".", "'s", "7", "\t", "the"]) for _ in range(60)) for _ in range(400)]
    rows = pa.RecordBatch.from_arrays([pa.array(texts)], ["text"])
    seen = 0
    for block in text_blocks([rows, rows], limit=2_000):     # the second time from what is remembered
        ids, counts = encoder(block)
        for own in np.split(ids, np.cumsum(counts)[:-1]):
            assert own.tolist() == plain(texts[seen % len(texts)]), texts[seen % len(texts)]
            seen += 1
    assert seen == 2 * len(texts)


def rows():
    return [(i, text) for i, text in enumerate([None, *ODD, *ODD])]


def test_packing_is_a_partition_of_all_ids(spark, plain):
    docs = rows()
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    found = pack(df, size=64, end_id=1, open_sequences=4).collect()
    by_doc, by_sequence = {}, {}
    for r in found:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for i, text in docs:
        pieces = sorted(by_doc.pop(i), key=lambda r: r.start)
        ids = [x for p in pieces for x in np.frombuffer(p.ids, np.uint32).tolist()]
        assert ids == plain(text) + [1]
        assert [p.start for p in pieces] == np.cumsum([0, *(p.length for p in pieces)])[:-1].tolist()
        assert {p.doc_tokens for p in pieces} == {len(ids)}
    assert not by_doc
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        assert [p.offset for p in pieces] == np.cumsum([0, *(p.length for p in pieces)])[:-1].tolist()
        assert sum(p.length for p in pieces) <= 64


def test_packing_leaves_little_room(spark):
    rng = random.Random(8)
    df = spark.createDataFrame([(i, "word " * rng.randrange(400)) for i in range(3000)], "doc_id long, text string")
    total, sequences = pack(df, size=256, open_sequences=32).agg(F.sum("length"), F.count_distinct("sequence_id")).first()
    assert total / (sequences * 256) > 0.97


def test_token_files_round_trip(spark, scratch, plain):
    docs = rows()
    path = os.path.join(scratch, "tokens")
    write_token_files(spark.createDataFrame(docs, "doc_id long, text string").repartition(5), path)
    stored = read_token_files(spark, path)
    assert {r.doc_id: r.ids for r in stored.collect()} == {i: plain(t) + [0] for i, t in docs}
    start = 0
    for got, (i, text) in zip(token_file_digest(stored).orderBy("doc_id").collect(), docs, strict=True):
        ids = np.array(plain(text) + [0], np.uint32)
        assert tuple(got) == (i, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_empty_tables(spark, scratch):
    none = spark.createDataFrame([], "doc_id long, text string, ids int")
    assert pack(none).count() == 0
    write_token_files(none, os.path.join(scratch, "none"))
    assert token_file_digest(read_token_files(spark, os.path.join(scratch, "none"))).count() == 0


def test_numbers_of_token_files_over_many_ranges(spark, scratch):
    docs = spark.range(0, 400_000, 1, 16).select(F.col("id").alias("doc_id"), F.lit("one two").alias("text"), F.lit("x").alias("ids"))
    write_token_files(docs, os.path.join(scratch, "many"))
    digest = token_file_digest(read_token_files(spark, os.path.join(scratch, "many")))
    assert digest.agg(F.count("*"), F.count_if(F.col("start") != 3 * F.col("doc_id"))).first() == (400_000, 0)
