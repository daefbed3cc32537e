"""Collocations against counting every phrase, and quotient filters against plain counters."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from brisa.llm.phrases import collocations
from brisa.llm.quotient_filter import QuotientFilter


def test_filters_keep_keys_and_counts():
    rng = np.random.default_rng(2)
    high = rng.integers(0, 50, 9000).astype(np.uint64) << np.uint64(40)
    low = rng.integers(0, 30, 9000).astype(np.uint64)
    high[:3000], low[:3000] = 7, 7
    want = Counter(zip(high.tolist(), low.tolist()))
    for bits in (0, 1, 5):
        shards = {}
        for part in np.array_split(np.arange(9000), 4):
            for row in QuotientFilter.counting(high[part], low[part]).shards(bits):
                shards.setdefault(row[0], []).append(QuotientFilter.from_row(bits, *row))
        merged = [QuotientFilter.merged(own) for own in shards.values()]
        got = {key: n for f in merged for key, n in zip(zip(*(k.tolist() for k in f.keys())), f.count.tolist())}
        assert got == want
    assert len(QuotientFilter.counting(high[:0], low[:0])) == 0


def brute_force(docs, least, most):
    counts, totals = {}, Counter()
    for text, lang in docs:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                own.update(tuple(words[i: i + size]) for i in range(len(words) - size + 1))
    out = set()
    for lang, own in counts.items():
        often = {p: a for p, a in own.items() if a >= least and len(p) > 1}
        rows = []
        for phrase, a in often.items():
            score, _, l, r = min((2000000 * a // (own[phrase[:k]] + own[phrase[k:]]), k, own[phrase[:k]], own[phrase[k:]])
                                 for k in range(1, len(phrase)))
            if not any(100 * b >= 80 * a and any(o[i: i + len(phrase)] == phrase for i in range(len(o) - len(phrase) + 1))
                       for o, b in often.items() if len(o) > len(phrase)):
                rows.append((-score, -a, " ".join(phrase).encode(), l, r))
        out |= {(lang, rank, p.decode(), -a, l, r, totals[lang], -score) for rank, (score, a, p, l, r) in enumerate(sorted(rows)[:most], 1)}
    return out


@pytest.mark.parametrize("known_words", [4_000_000, 6])
def test_collocations_equal_brute_force(spark, known_words):
    rng = random.Random(9)
    vocabulary = ["New", "new", "York", "straße", "a", "b", "c\x00", "d", *(f"w{i}" for i in range(40))]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    docs = [(None, "en"), ("", None), (" . ", "xx"), ("same " * 300, "en")]
    for i in range(300):
        words = rng.choices(vocabulary, weights, k=rng.randrange(60))
        words[5:5] = rng.choice([["new", "york", "city", "hall"], ["in", "spite", "of"], []])
        docs.append(("".join(w + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n"]) for w in words), rng.choice(["en", "en", "de", None])))
    docs += docs[20:60]
    df = spark.createDataFrame([(t, g, 1) for t, g in docs], "text string, lang string, n int").repartition(5)
    assert {tuple(r) for r in collocations(df, 10, 40, known_words).collect()} == brute_force(docs, 10, 40)


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
