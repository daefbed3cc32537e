from itertools import combinations

import pytest

from brisa.operators.itemsets import frequent_sets


def brute_force(rows, per):
    baskets = {}
    for basket, item in rows:
        if basket is not None:
            baskets.setdefault(basket, set()).update({item} - {None})
    total, counts = len(baskets), {}
    for items in baskets.values():
        for size in range(1, len(items) + 1):
            for some in combinations(sorted(items), size):
                counts[some] = counts.get(some, 0) + 1
    found = {}
    for some, n in counts.items():
        if len(some) > 1 and n >= 2 and n * per >= total:
            expected = 1.0
            for item in some:
                expected *= counts[(item,)] / total
            found[some] = (n, n / total, n / total / expected)
    return found


@pytest.mark.parametrize("per", [3, 5, 10_000])
def test_equals_brute_force(spark, per):
    rows = [(n, item) for n in range(60) for k, item in enumerate(["a", "A", "a ", "é", "b", "c"]) if n * (k + 3) % 7 < 3]
    rows += rows[:20] + [(None, "a"), (None, "b"), (99, None), (98, "a"), (98, None)]
    got = frequent_sets(spark.createDataFrame(rows, "n long, what string"), "n", "what", per).collect()
    want = brute_force(rows, per)
    assert len(got) == len(want) and want
    for row in got:
        assert (row.baskets, row.share, row.lift) == pytest.approx(want[tuple(row["items"])])


def test_nothing_in_common(spark):
    for rows in ([], [(1, "a"), (2, "b")], [(1, "a"), (1, "b")]):
        assert frequent_sets(spark.createDataFrame(rows, "n long, what string"), "n", "what").count() == 0
