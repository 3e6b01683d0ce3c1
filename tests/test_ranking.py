"""Both ranking strategies against a brute-force ranking, with a hot group and ties."""

import random

import pytest
from pyspark.sql import functions as F

from postpulse.operators.ranking import controversial_key, rank_within


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(7)
    out = []
    for i in range(3000):
        group = "hot" if i % 3 else rnd.choice(["a", "b", "c", None])
        score = rnd.choice([None, rnd.randint(-5, 5)])
        out.append((group, f"id{i:05d}", score))
    return out


def brute(rows, n):
    groups = {}
    for g, i, s in rows:
        groups.setdefault(g, []).append((i, s))
    want = {}
    for g, items in groups.items():
        items.sort(key=lambda x: (x[1] is None, -(x[1] or 0), x[0]))
        for r, (i, _) in enumerate(items, start=1):
            if n <= 0 or r <= n:
                want[(g, i)] = r
    return want


@pytest.mark.parametrize("n", [0, -1, 5, 1500])
def test_rank_within_matches_brute_force(spark, rows, n):
    df = spark.createDataFrame(rows, "g string, id string, score int").repartition(7)
    order = [F.col("score").desc_nulls_last(), F.col("id").asc()]
    got = {(r["g"], r["id"]): r["rank"] for r in rank_within(df, ["g"], order, n).collect()}
    assert got == brute(rows, n)


def test_rank_without_groups_numbers_every_row(spark, rows):
    df = spark.createDataFrame(rows, "g string, id string, score int")
    got = sorted(r["rank"] for r in rank_within(df, [], [F.col("id").asc()], 0).collect())
    assert got == list(range(1, len(rows) + 1))


def test_controversial_key_edge_cases(spark):
    df = spark.createDataFrame([(0, 0), (None, 3), (4, 4), (9, 1)], "ups int, downs int")
    got = [r[0] for r in df.select(controversial_key(F.col("ups"), F.col("downs"))).collect()]
    assert got == [0.0, 0.0, 8.0, round(10 ** (1 / 9), 7)]


def test_prefix_max_before_matches_brute_force(spark, rows):
    from postpulse.operators.ranking import prefix_max_before
    data = [(g, i, s) for i, (g, _, s) in enumerate(rows)]
    df = spark.createDataFrame(data, "g string, o int, v int").repartition(5)
    got = {r["o"]: r["m"] for r in prefix_max_before(df, ["g"], "o", "v", "m").collect()}
    best, want = {}, {}
    for g, o, v in data:
        want[o] = best.get(g)
        if v is not None:
            best[g] = v if best.get(g) is None else max(best[g], v)
    assert got == want


def test_ids_are_distinct_and_above_the_start(spark):
    from postpulse.operators.ranking import spaced_ids
    df = spark.range(0, 100, 1, 7).where("id % 3 = 0 OR id > 60").persist()
    got = [r["index"] for r in spaced_ids(df, 41).collect()]
    assert len(set(got)) == len(got) == df.count() and min(got) > 41 and max(got) <= 41 + 7 * 15
