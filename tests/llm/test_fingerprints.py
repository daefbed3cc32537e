"""Edited texts and the likeness of fingerprints."""

import hashlib
import random

import pyarrow as pa
from pyspark.sql import functions as F

from brisa.llm.fingerprints import compare_edits, fingerprints, likeness


def made_documents():
    rng = random.Random(12)
    words = ["".join(rng.choice("abcdeéfgh") for _ in range(rng.randrange(1, 9))) for _ in range(900)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    rows = [text(rng.randrange(200, 600)) for _ in range(60)] + [None, "", "a", "ab", text(3), "z" * 3000, text(20_000)]
    rows += [rows[4], rows[4]]
    rng.shuffle(rows)
    return [(7 * i - 20, text) for i, text in enumerate(rows)]


def test_edits_and_likeness(spark):
    docs = made_documents()
    df = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, part int").repartition(5)
    got = {r.doc_id: r for r in compare_edits(df).collect()}
    assert len(got) == len(docs)
    prints = {}
    for (i, text), (_, after) in zip(docs, docs[1:] + docs[:1]):
        text, after, row = text or "", after or "", got[i]
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert prints.setdefault(text, row.fingerprint) == row.fingerprint
        if min(len(text), len(after)) > 800 and len(set(text)) > 1 and text != after:
            assert 0.2 < row.near_edited < 0.8 and row.near_next < 0.1
        if edited == text:
            assert row.near_edited == 1


def test_fingerprints_ignore_other_texts_and_small_edits():
    rng = random.Random(2)
    text = "".join(rng.choice("abcdefgh ") for _ in range(4000))
    a, b = fingerprints(pa.array([text, "x " + text]))
    assert fingerprints(pa.array(["other", text]))[1] == a
    assert likeness(a, b) > 0.9
    assert fingerprints(pa.array(["", None])) == ["", ""]


def test_single_document_and_empty_table(spark):
    df = spark.createDataFrame([(3, "abcd")], "doc_id long, text string")
    assert compare_edits(df).first().edited_sha256 == hashlib.sha256(b"abab").hexdigest()
    assert compare_edits(df.where(F.lit(False))).count() == 0


def test_kept_half_of_short_texts_is_seen():
    rng = random.Random(9)
    text = lambda n: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(n))
    for size in [*range(8, 120), 399, 400, 799, 800] * 3:
        one, other = text(size), text(size)
        a, b = fingerprints(pa.array([one, one[: size - size // 2] + other[: size // 2]]))
        assert 0.05 < likeness(a, b) < 0.9, size


def test_copy_behind_a_long_insertion_is_alike():
    rng = random.Random(4)
    text = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    one = text(20_000)
    a, b = fingerprints(pa.array([one, text(3000) + one]))
    assert likeness(a, b) > 0.8
