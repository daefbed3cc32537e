"""Repeated-string removal against a brute-force count of all strings of the given length."""

import random
from collections import Counter

from pyspark.sql import functions as F

from brisa.llm.repeats import remove_repeats, without_repeats


def expected(docs, length):
    data = {i: (text or "").encode() for i, text in docs}
    seen = Counter(d[p:p + length] for d in data.values() for p in range(len(d) - length + 1))
    out = {}
    for i, d in data.items():
        gone = [False] * len(d)
        for p in range(len(d) - length + 1):
            if seen[d[p:p + length]] > 1:
                gone[p:p + length] = [True] * length
        out[i] = bytes(b for b, g in zip(d, gone) if not g), sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
    return out


def made_documents(seed=2):
    """Invented texts with shared passages of many lengths, edited copies, periodic text and odd rows."""
    rng = random.Random(seed)
    text = lambda n: "".join(rng.choice("abcdeé fgh\n") for _ in range(n))
    passages = [text(n) for n in (39, 40, 41, 60, 150)]
    rows = []
    for _ in range(60):
        parts = [text(rng.randrange(80))]
        for _ in range(rng.randrange(3)):
            parts += [rng.choice(passages)[rng.randrange(5):], text(rng.randrange(50))]
        rows.append("".join(parts))
    near = list(text(300))
    for _ in range(6):
        near[rng.randrange(300)] = "X"
        rows.append("".join(near))
    rows += [rows[0], rows[0], None, "", "z" * 39, "y" * 40, "y" * 40 + "q", "ab" * 100, "long words " + text(5000)]
    return list(enumerate(rows))


def check(spark, docs, length, **options):
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    got = {r.doc_id: (bytes(r.kept), len(r.starts or ())) for r in remove_repeats(df, length, **options).collect()}
    assert got == expected(docs, length)


def test_matches_brute_force(spark):
    check(spark, made_documents(), 40, batches=3)


def test_crowded_heads_and_long_texts_in_pieces(spark, monkeypatch):
    monkeypatch.setattr("brisa.llm.repeats.TASK_STRETCHES", 5)
    check(spark, made_documents(3), 40, batches=2)


def test_pieces_of_a_long_text(monkeypatch):
    import pyarrow as pa

    from brisa.llm import repeats

    rng = random.Random(5)
    text = "".join(rng.choice("abcd") for _ in range(5000))
    batch = pa.RecordBatch.from_arrays([pa.array([1]), pa.array([text])], ["doc_id", "text"])
    whole = pa.Table.from_batches(repeats._suffixes(40)[0](iter([batch])))
    monkeypatch.setattr(repeats, "PLACE_BITS", 10)
    cut = pa.Table.from_batches(repeats._suffixes(40)[0](iter([batch])))
    covered = lambda t: {p for a, b in zip(t["low"].to_pylist(), t["high"].to_pylist()) for p in range(a, b + 1)}
    assert covered(whole) == covered(cut) == set(range(5000 - 39))


def test_empty_table_and_clashing_columns(spark):
    df = spark.createDataFrame([(1, "a", 1, 2)], "doc_id long, text string, head int, low int")
    assert [tuple(r)[:2] for r in remove_repeats(df, batches=1).collect()] == [(1, 1)]
    assert remove_repeats(df.where(F.lit(False)), batches=1).count() == 0


def test_rows_keep_columns_with_clashing_names(spark):
    shared = "shared passage " * 5
    df = spark.createDataFrame([(1, "1|" + shared, 7, 8, "x"), (2, shared + "|2", 9, 10, None), (3, None, 1, 1, "")],
                               "doc_id long, text string, starts int, ends int, _of string")
    got = {tuple(r) for r in without_repeats(df, length=40, batches=1).collect()}
    assert {r[0]: r[2:] for r in got} == {1: (7, 8, "x"), 2: (9, 10, None), 3: (1, 1, "")}
    texts = {r[0]: r[1] for r in got}
    assert texts[1].startswith("1|") and texts[2].endswith("|2") and texts[3] is None and len(texts[1] + texts[2]) < 20
