import os

import pytest
from brisa.plans import documents, tweets
from tests.oracle import assert_matches


@pytest.mark.parametrize("name", ["tweet_top_terms", "tweet_top_terms_punct", "tweet_most_active_user",
                                  "tweet_shortest"])
def test_tweets_against_sql(spark, sf001, name):
    assert_matches(getattr(tweets, name)(spark, sf001), sf001, getattr(tweets, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["word_count", "word_count_stopwords", "word_count_normalized",
                                  "word_count_saved"])
def test_documents_against_sql(spark, sf001, name):
    assert_matches(getattr(documents, name)(spark, sf001), sf001, getattr(documents, name.upper() + "_SQL"))


def test_normalized_sql_form_equals_dataframe_form(spark, sf001):
    a = documents.word_count_normalized(spark, sf001)
    b = documents.word_count_normalized_sql(spark, sf001)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_word_count_saved_writes_lines(spark, sf001, scratch):
    out = os.path.join(scratch, "wc")
    df = documents.word_count_saved(spark, sf001, output=out)
    lines = []
    for p in sorted(x for x in os.listdir(out) if x.startswith("part-")):
        with open(os.path.join(out, p), encoding="utf-8") as fh:
            lines.extend(fh.read().split("\n")[:-1])
    want = [r.line for r in df.orderBy("rank").collect()]
    assert len(lines) == len(want)
    assert lines[:50] == want[:50]
    ranks = sorted(r.rank for r in df.select("rank").collect())
    assert ranks == list(range(1, len(ranks) + 1))
