"""The n-gram join against a brute-force comparison of all pairs."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from brisa.llm.ngram_join import _postings, ngram_join

WORD = re.compile("[^\x20\x09-\x0D]+")


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def expected(docs, size, percent):
    sets = {}
    for i, text in docs:
        words = WORD.findall(lower(text or ""))
        sets[i] = ({tuple(words[j:j + size]) for j in range(len(words) - size + 1)} or ({tuple(words)} if words else set()))
    root = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        x, y = sets[a], sets[b]
        if x and y and 100 * len(x & y) >= percent * len(x | y):
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    return {(i, len(sets[i]), root[i]) for i in sets}


def made_documents(seed=1):
    """Invented texts: near copies of a few bases, copies, and odd rows."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    shared = [rng.choice(vocabulary) for _ in range(30)]
    rows = []
    for base in range(12):
        words = [rng.choice(vocabulary) for _ in range(rng.choice([6, 12, 60, 150]))]
        if base % 3 == 0:
            words += shared
        for _ in range(12):
            copy = list(words)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append(" ".join(copy))
    rows += [None, "", " \n\t ", "one", "One", "one two", "É é", "é é", "a\x0bb c d", "A B C D", "long " * 20_000]
    return list(enumerate(rows, start=5))


def test_matches_brute_force(spark):
    docs = made_documents()
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    for size, percent in ((3, 90), (5, 80)):
        got = {tuple(r) for r in ngram_join(df, size, percent).select("doc_id", "n_shingles", "component_id").collect()}
        assert got == expected(docs, size, percent)


def test_large_group_of_near_copies_in_tiles(spark, monkeypatch):
    monkeypatch.setattr("brisa.llm.ngram_join.LIST_MEMBERS", 20)
    monkeypatch.setattr("brisa.llm.ngram_join.COMMON_FROM", 10)
    rng = random.Random(3)
    words = [f"w{i}" for i in range(120)]
    docs = []
    for i in range(150):
        copy = list(words)
        for _ in range(rng.randrange(5)):
            copy[rng.randrange(120)] = f"x{rng.randrange(1000)}"
        docs.append((i, " ".join(copy)))
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(2)
    assert {tuple(r) for r in ngram_join(df, 3, 90).collect()} == expected(docs, 3, 90)


def test_empty_table_and_clashing_columns(spark):
    df = spark.createDataFrame([(1, "a b c", 1, 2), (2, "a b c", 3, 4)],
                               "doc_id long, text string, set_id int, component int")
    assert {tuple(r) for r in ngram_join(df).collect()} == {(1, 1, 1), (2, 1, 1)}
    assert ngram_join(df.where(F.lit(False))).count() == 0


def test_list_rows_stay_narrow():
    """A row of a list, laid out in 8-byte fields as in a shuffle, takes at most 25 bytes once compressed."""
    draw = np.random.default_rng(3)
    texts = [" ".join(f"w{n}" for n in draw.integers(0, 10**9, 500)) for _ in range(40)]      # made-up words
    batch = pa.RecordBatch.from_arrays([pa.array(texts), pa.array(range(40))], ["text", "doc_id"])
    none = np.array([], np.uint64)
    rows = pa.Table.from_batches(_postings(5, 80, none, none.astype(np.int64))[0](iter([batch])))
    fields = [np.full(len(rows), 76 << 32 | 128)]
    fields += [np.zeros(len(rows), np.int64) if c == "sketch" else rows[c].to_numpy().astype(np.int64) for c in rows.column_names]
    data = np.column_stack(fields).tobytes()
    assert len(pa.compress(data, codec="lz4_raw", asbytes=True)) <= 25 * len(rows)
