import random

import pytest

from rowsieve.operators import global_rank, global_ranks
from rowsieve.plans.views import top_by_rank


def brute_rank(values, v):
    # Descending, NULL first: rank = 1 + rows strictly before.
    if v is None:
        return 1
    return 1 + sum(1 for x in values if x is None or x > v)


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_global_rank_matches_brute_force(spark, partitions):
    rnd = random.Random(7)
    values = [rnd.choice([None, *range(20)]) for _ in range(300)] + [5] * 40
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
    got = {r.id: r.r for r in global_rank(df, "v", "r", partitions=partitions).collect()}
    assert got == {i: brute_rank(values, v) for i, v in enumerate(values)}


def test_global_rank_empty(spark):
    df = spark.createDataFrame([], "id int, v int")
    assert global_rank(df, "v", "r").count() == 0


@pytest.mark.parametrize("k", [1, 3, 10, 500])
def test_top_by_rank_keeps_ties(spark, k):
    rnd = random.Random(k)
    values = [rnd.choice(range(6)) for _ in range(120)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
    got = {r.id: r.r for r in top_by_rank(df, "v", "r", k).collect()}
    want = {i: brute_rank(values, v) for i, v in enumerate(values) if brute_rank(values, v) <= k}
    assert got == want


@pytest.mark.parametrize("partitions", [1, 4])
def test_two_ranks_in_one_pass(spark, partitions):
    rnd = random.Random(partitions)
    rows = [(i, rnd.choice([None, *range(8)]), rnd.choice(range(30))) for i in range(250)]
    df = spark.createDataFrame(rows, "id int, a int, b bigint")
    out = global_ranks(df, {"a": "ra", "b": "rb"}, value_type="bigint", partitions=partitions).collect()
    a_values, b_values = [r[1] for r in rows], [r[2] for r in rows]
    got = {r.id: (r.ra, r.rb) for r in out}
    assert got == {i: (brute_rank(a_values, a), brute_rank(b_values, b)) for i, a, b in rows}
