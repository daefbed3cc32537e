"""Tweet reports: top terms under two cleaners, most active user, shortest tweet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brisa.functions.text import (TWEET_STOP_WORDS, keep_letters_digits, single_space_tokens,
                                  strip_tweet_punctuation)
from brisa.operators.graph import influence
from brisa.operators.relational import top_k
from brisa.operators.text import top_tokens
from brisa.sources.tables import read_table

_STOP_SQL = "('the','in','to','at','RT','with','a','for','of','on','')"

TWEET_TOP_TERMS_SQL = f"""
SELECT word, COUNT(*) AS occurrences,
       CAST(row_number() OVER (ORDER BY COUNT(*) DESC, word) AS INTEGER) AS rank
FROM (SELECT regexp_replace(w, '[^\\p{{L}}\\p{{N}}]', '', 'g') AS word
      FROM (SELECT unnest(string_split(tweet, ' ')) AS w FROM tweets WHERE tweet IS NOT NULL))
WHERE word NOT IN {_STOP_SQL}
GROUP BY word ORDER BY occurrences DESC, word LIMIT 10
"""


def tweet_top_terms(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Top words after deleting every character that is not a letter or digit."""
    tweets = read_table(spark, base_dir, "tweets").where(F.col("tweet").isNotNull())
    tokens = F.transform(single_space_tokens("tweet"), keep_letters_digits)
    return top_tokens(tweets, tokens, k, TWEET_STOP_WORDS)


TWEET_TOP_TERMS_PUNCT_SQL = f"""
SELECT word, COUNT(*) AS occurrences,
       CAST(row_number() OVER (ORDER BY COUNT(*) DESC, word) AS INTEGER) AS rank
FROM (SELECT regexp_replace(w, '[+\\-.#:,?!_]', '', 'g') AS word
      FROM (SELECT unnest(string_split(tweet, ' ')) AS w FROM tweets WHERE tweet IS NOT NULL))
WHERE word NOT IN {_STOP_SQL}
GROUP BY word ORDER BY occurrences DESC, word LIMIT 10
"""


def tweet_top_terms_punct(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Top words when only the characters + - . # : , ? ! _ are deleted."""
    tweets = read_table(spark, base_dir, "tweets").where(F.col("tweet").isNotNull())
    tokens = F.transform(single_space_tokens("tweet"), strip_tweet_punctuation)
    return top_tokens(tweets, tokens, k, TWEET_STOP_WORDS)


TWEET_MOST_ACTIVE_USER_SQL = """
SELECT user_name, COUNT(*) AS tweets FROM tweets GROUP BY user_name ORDER BY tweets DESC, user_name LIMIT 1
"""


def tweet_most_active_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """The user with most tweet rows, ties by name."""
    tweets = read_table(spark, base_dir, "tweets")
    counts = tweets.groupBy("user_name").agg(F.count(F.lit(1)).alias("tweets"))
    return top_k(counts, [F.col("tweets").desc(), F.col("user_name").asc()], 1).drop("rank")


TWEET_SHORTEST_SQL = """
SELECT tweet_id, user_name, tweet, CAST(length(tweet) AS INTEGER) AS length, date_time
FROM tweets WHERE tweet IS NOT NULL ORDER BY length(tweet), tweet_id LIMIT 1
"""


def tweet_shortest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shortest non-null tweet in code points, ties by smallest id."""
    tweets = read_table(spark, base_dir, "tweets").where(F.col("tweet").isNotNull())
    measured = tweets.select("tweet_id", "user_name", "tweet",
                             F.length("tweet").cast("int").alias("length"), "date_time")
    return top_k(measured, [F.col("length").asc(), F.col("tweet_id").asc()], 1).drop("rank")


def mention_rank(tweets: DataFrame) -> DataFrame:
    """Mentions and importance of everybody who writes or is mentioned.

    Importance flows from each author to the users they mention. Rows with the same
    tweet_id count once; users who mention themselves gain nothing by it.
    """
    tweets = tweets.dropDuplicates(["tweet_id"])
    names = F.explode(F.regexp_extract_all("tweet", F.lit("@([A-Za-z0-9_]+)"), 1))
    mentions = (tweets.select(F.col("user_name").alias("source"), names.alias("target"))
                .groupBy("source", "target").agg(F.count(F.lit(1)).alias("weight"))).checkpoint()
    users = (tweets.select(F.col("user_name").alias("user")).unionByName(mentions.select(F.col("target").alias("user")))
             .where("user is not null").distinct().checkpoint())
    links = mentions.where("source <> target")
    counts = links.groupBy(F.col("target").alias("user")).agg(F.sum("weight").alias("mentions"))
    return (influence(users, links).join(counts, "user", "left")
            .select(F.col("user").alias("user_name"), F.coalesce("mentions", F.lit(0)).cast("long").alias("mentions"), "score"))


def tweet_mention_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most influential users by who mentions them."""
    return mention_rank(read_table(spark, base_dir, "tweets"))
