"""Lexical search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

from brisa.llm.lexical_search import Queries, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, queries, most):
    counts = {i: Counter(terms(t)) for i, t in docs}
    sizes = {i: sum(c.values()) for i, c in counts.items()}
    n_docs, words = sum(1 for n in sizes.values() if n), sum(sizes.values())
    frequency = Counter(term for c in counts.values() for term in c)
    found = set()
    for q, text in enumerate(queries):
        scores = []
        for i, count in counts.items():
            damping, score = 50 + (50 * sizes[i] * n_docs) // max(words, 1), 0
            for term in set(terms(text)):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * frequency[term] + 1)))
                score += weight * (10**9 * count[term] // (1000 * count[term] + 20 * damping))
            if score > 0:
                scores.append((-score, i))
        found |= {(q, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:most], 1)}
    return found


def test_search_equals_brute_force(spark):
    rng = random.Random(5)
    vocabulary = ["the", "The", "été", "x1", "漢字", *(f"w{i}" for i in range(300))]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    texts = [None, "", " .,;", "the", "the " * 400, "loud " * 300, "loud quiet", *(" ".join(rng.choices(vocabulary, weights, k=rng.randrange(1, 80))) for _ in range(500))]
    texts += texts[200:260]
    docs = list(enumerate(texts))
    queries = [None, "", "nowhere", "LOUD", "the-w7_w9", "W250 w251 w252", *texts[10:20]]
    df = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, bound int").repartition(6)
    for most in (1, 7, 50):
        found = {tuple(r) for r in search(df, Queries.of(list(range(len(queries))), queries), most).collect()}
        assert found == brute_force(docs, queries, most)


def test_search_without_documents_or_ids(spark):
    df = spark.createDataFrame([(None, "word"), (3, "word"), (3, "word word")], "doc_id long, text string")
    queries = Queries.of([7], ["word"])
    assert [(r.rank, r.doc_id) for r in search(df, queries).orderBy("rank").collect()] == [(1, 3), (2, 3)]
    assert search(df.where("false"), queries).count() == 0
    assert search(df, Queries.of([], [])).count() == 0
