import re

import numpy as np
import pytest

from brisa.plans import tweets
from brisa.sources.tables import read_table


def brute_force(rows):
    """Mentions and scores from the linear equations."""
    rows = {r.tweet_id: r for r in rows}.values()
    names = {r.user_name for r in rows} - {None}
    links = []
    for r in rows:
        for name in re.findall("@([A-Za-z0-9_]+)", r.tweet or ""):
            names.add(name)
            links.append((r.user_name, name))
    at = {name: k for k, name in enumerate(sorted(names))}
    n, weight = len(at), np.zeros((len(at),) * 2)
    for u, v in links:
        if u is not None and u != v:
            weight[at[u], at[v]] += 1
    given = weight.sum(axis=1, keepdims=True)
    flow = np.where(given > 0, weight / np.maximum(given, 1), 1 / n)
    score = np.linalg.solve(np.eye(n) - 0.85 * flow.T, np.full(n, 0.15 / n))
    return {name: (weight[:, k].sum(), score[k]) for name, k in at.items()}


def check(got, rows):
    want = brute_force(rows)
    assert {r.user_name for r in got} == set(want) and len(got) == len(want)
    for row in got:
        mentions, score = want[row.user_name]
        assert row.mentions == mentions and row.score == pytest.approx(score, rel=1e-5)


def test_equals_linear_equations(spark, sf001):
    check(tweets.tweet_mention_rank(spark, sf001).collect(), read_table(spark, sf001, "tweets").collect())


def test_circles_repeats_and_nobody(spark):
    # Made-up tweets.
    rows = spark.createDataFrame(
        [(1, "a", "@b hi @b,@c"), (1, "a", "@b hi @b,@c"), (2, "b", "x@a"), (3, "c", "@c @@A @"), (4, "d", None), (5, "e", "@é")],
        "tweet_id long, user_name string, tweet string")
    check(tweets.mention_rank(rows).collect(), rows.collect())
    quiet = rows.where("tweet_id = 4")
    assert [tuple(r) for r in tweets.mention_rank(quiet).collect()] == [("d", 0, 1.0)]
    assert tweets.mention_rank(rows.where("false")).count() == 0
