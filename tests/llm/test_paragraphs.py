"""Passages planted into made-up texts are found; other texts are left alone."""

import random

from pyspark.sql import functions as F

from brisa.llm import paragraphs
from brisa.llm.paragraphs import repeated_paragraphs, tune_bands


def test_bands_reach_the_recall():
    bands, rows = tune_bands(0.8, 0.95)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.95


def test_planted_passages(spark):
    rng = random.Random(21)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randrange(1, 8))) for _ in range(3000)]
    text = lambda n: [rng.choice(words) for _ in range(n)]
    docs, planted = [], set()
    for p in range(60):
        passage = text(rng.randrange(51, 90))
        for _ in range(3):
            own, at = text(200), rng.randrange(200)
            planted.add(len(docs))
            docs.append((len(docs), " ".join(own[:at] + passage + own[at:])))
    clean = range(len(docs), len(docs) + 200)
    docs += [(i, " ".join(text(150))) for i in clean] + [(900, None), (901, ""), (902, "a b c")]
    df = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, content int").repartition(3)
    found = repeated_paragraphs(df).collect()
    caught = {r.doc_id for r in found}
    assert len(caught & planted) >= 0.95 * len(planted)
    assert caught <= planted
    clusters = {}
    for r in found:
        clusters.setdefault(r.cluster_id, []).append(r)
    assert all(len(c) == c[0].copies >= 2 and sum(not r.removed for r in c) == 1 for c in clusters.values())


def test_empty_table(spark):
    assert repeated_paragraphs(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_changed_copies_join_their_cluster(spark):
    rng = random.Random(5)
    words = [f"w{rng.randrange(10_000)}" for _ in range(400)]
    rows = [(1, " ".join(words)), (2, " ".join([*words[:200], "changed", *words[201:]]))]
    found = repeated_paragraphs(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.where(F.col("copies") >= 2).count() > 20


def test_paragraph_with_a_changed_inner_word_joins_its_cluster(spark):
    rng = random.Random(8)
    text = lambda n: [f"w{rng.randrange(10_000)}" for _ in range(n)]
    paragraph = text(100)
    changed = [*paragraph[:47], "changed", *paragraph[48:]]
    rows = [(1, " ".join(text(70)) + "\n" + " ".join(paragraph) + "\n" + " ".join(text(80))),
            (2, " ".join(text(90)) + "\n" + " ".join(changed)), (3, " ".join(paragraph)), (4, " ".join(changed))]
    found = repeated_paragraphs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = {i: t.encode() for i, t in rows}
    whole = [r for r in found if len(texts[r.doc_id][r.start: r.end].split()) == 100]
    assert {r.doc_id for r in whole} == {1, 2, 3, 4} and len({r.cluster_id for r in whole}) == 1


def test_near_copies_meet_under_a_crowded_key(spark, monkeypatch):
    """Every two contents of a key are compared, also when the key is dealt into parts."""
    monkeypatch.setattr(paragraphs, "LIST_MEMBERS", 8)
    rng = random.Random(3)
    text = lambda n: [f"w{rng.randrange(10_000)}" for _ in range(n)]
    rows, contents = [], []
    for pair in range(30):
        words = text(60)
        for words in (words, [*words[:30], "changed", *words[31:]]):
            rows.append((len(rows), " ".join(words)))
            contents.append((rng.randrange(1 << 60), [7], (rows[-1][0], 0, len(rows[-1][1]))))
    links = paragraphs._near_links(
        spark.createDataFrame(rows, "doc_id long, text string"),
        spark.createDataFrame(contents, "content long, bands array<long>, ref struct<doc_id:long,start:long,end:long>"), 0.8)
    found = {frozenset(r) for r in links.collect()}
    assert found == {frozenset((a[0], b[0])) for a, b in zip(contents[::2], contents[1::2])}


def test_shared_passages_and_short_copies_are_covered_whole(spark):
    rng = random.Random(14)
    text = lambda n: [f"w{rng.randrange(10_000)}" for _ in range(n)]
    rows, shared = [], {}
    for size in (31, 40, 51, 100) * 8:
        passage = text(size)
        for _ in range(2):
            before = text(rng.randrange(80))
            shared[len(rows)] = (len(before), len(before) + size)
            rows.append((len(rows), " ".join(before + passage + text(rng.randrange(80)))))
    for size in (1, 5, 15, 16, 20, 30):
        copy = text(size)
        for _ in range(2):
            shared[len(rows)] = (0, size)
            rows += [(len(rows), " ".join(copy)), (len(rows) + 1, " ".join(text(7)))]
    covered = {}
    for r in repeated_paragraphs(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect():
        data = rows[r.doc_id][1].encode()
        begin = len(data[: r.start].split())
        covered.setdefault(r.doc_id, set()).update(range(begin, begin + len(data[r.start: r.end].split())))
    assert covered == {i: set(range(*places)) for i, places in shared.items()}
