"""Ranked search, whitening and class-model scores on small rows, against plain versions."""

import math
import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest

from postpulse.llm import class_model, ranked_search, vector_search, whitening

# Made-up texts: null, empty, signs only, ties, repeats, a very long one, and words beyond ASCII.
TEXTS = [None, "", " .,;\x7f ", "red fox", "red fox", "Red FOX red", "fox", "straße ÉTÉ été 42", "red " * 300 + "fox", "blue\x00fox\nred-hen",
         " ".join(f"w{i}" for i in range(5000)) + " hen", "hen hen owl"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 7 % 12, t, "x", 1) for i, t in enumerate(TEXTS)] + [(None, "red owl", "x", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, rank string, score int").repartition(3)


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(texts, items, k):
    counts = [(i, Counter(terms(t))) for i, t in texts]
    total, everything = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    rows = []
    for item, text in items:
        scores = []
        for i, c in counts:
            length = 75 + 25 * sum(c.values()) * total // everything
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * sum(t in d for _, d in counts) + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * length)) for t in terms(text) if c[t])
            scores += [(-score, i)] if score else []
        rows += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


@pytest.mark.parametrize("k", [2, 20])
def test_ranked_search(spark, docs, k, monkeypatch):
    monkeypatch.setattr(ranked_search, "ITEMS", 2)  # several blocks
    items = [(1, "red red fox"), (2, "HEN owl w17"), (3, None), (4, "nowhere"), (5, "été 42 fox"), (5, "été 42 fox")]
    found = ranked_search.ranked(ranked_search.indexed(docs), spark.createDataFrame(items, "item_id long, text string"), k)
    assert sorted(map(tuple, found.collect())) == plain_ranking([(i * 7 % 12, t) for i, t in enumerate(TEXTS)], items[:5], k)


def test_ranked_search_in_nothing(spark, docs):
    items = spark.createDataFrame([(1, "red")], "item_id long, text string")
    assert ranked_search.ranked(ranked_search.indexed(docs.where("false")), items).count() == 0
    assert ranked_search.ranked(ranked_search.indexed(docs), items.where("false")).count() == 0


def test_sketch_bounds_every_count():
    rng = np.random.default_rng(3)
    keys, counts = rng.integers(0, 1 << 63, 4000, np.uint64), rng.integers(1, 600, 4000).astype(np.uint32)
    sketch = ranked_search.sketch_of(keys, counts)
    assert (sketch[keys & np.uint64(len(sketch) - 1)] >= np.minimum(counts, 255)).all()


def vectors_of(spark, rows):
    return spark.createDataFrame([(i, v, 5) for i, v in rows], "vec_id long, embedding array<double>, n int").repartition(2)


def plain_nearest(ids, x, queries, k):
    scores = x @ x.T
    return {(int(ids[q]), int(ids[i]), int(scores[q, i])) for q in queries
            for i in sorted((i for i in range(len(ids)) if ids[i] != ids[q]), key=lambda i: (-scores[q, i], ids[i]))[:k]}


def test_search_deals_queries_and_vectors_to_small_tasks(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "HELD", 60)    # several groups of queries
    monkeypatch.setattr(vector_search, "SHARD", 100)  # several shards of vectors
    x = np.random.default_rng(4).integers(-9, 9, (400, 6))
    rows = [(i, (v / 1024).tolist()) for i, v in enumerate(x)] + [(900, []), (901, []), (910, None), (920, [1.0, None, 0.0, 0.0, 0.0, 0.0])]
    vectors = vectors_of(spark, rows)
    found = vector_search.nearest(vectors, vectors.where("vec_id % 10 = 0"), 5).collect()
    want = plain_nearest(np.arange(400), x, range(0, 400, 10), 5)
    assert {(r.query_id, r.vec_id, r.score) for r in found} == want | {(900, 901, 0)} and len(found) == len(want) + 1


@pytest.mark.parametrize("spread", [0.0, 3.0])
def test_best_rows_over_several_blocks(spread):
    """With a wide spread few components make up most of a score, so that searches stop early."""
    rng = np.random.default_rng(6)
    x = np.floor(1024 * rng.normal(size=(3000, 16)) * np.exp(spread * rng.normal(size=(3000, 16))))
    x[2000:2400] = x[7]
    ids = rng.permutation(3000)
    best = vector_search.BestRows(ids[:40], x[:40], 10)
    for i in range(0, 3000, 150):
        best.add(ids[i:i + 150], x[i:i + 150])
    found = [row for b in best.rows() for row in zip(*(c.to_pylist() for c in b.columns))]
    assert len(found) == 400 and set(found) == plain_nearest(ids, x.astype(np.int64), range(40), 10)


def test_whitening_matches_plain_covariance(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(40, 6)) * [3, 2, 1, 1, 0.5, 0.1] + 1000
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(100, x[0].tolist()), (101, None), (102, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (103, [math.nan] * 6)]
    found = whitening.whitened(vectors_of(spark, rows), 4).toPandas()
    assert sorted(found.vec_id.unique()) == [*range(40), 100] and len(found) == 41 * 4
    whole = np.floor(64 * x).astype(np.int64) + 1_000_000
    centred = whole - whole.mean(axis=0)
    values, parts = np.linalg.eigh(centred.T @ centred / 40)
    values, parts = values[::-1][:4], parts[:, ::-1][:, :4]
    table = found.sort_values(["vec_id", "component"]).whitened.to_numpy().reshape(-1, 4)
    want = centred @ parts / np.sqrt(values)
    assert np.allclose(table[:40] * np.sign((table[:40] * want).sum(axis=0)), want, atol=1e-9) and np.allclose(table[40], table[0])
    assert np.allclose(found[found.vec_id == 0].sort_values("component").explained, values / np.trace(centred.T @ centred / 40))
    deviation = {i: int(((40 * whole[i] - whole.sum(axis=0)) ** 2).sum()) for i in range(40)}
    assert all(int(d) == deviation[i % 100] for i, d in zip(found.vec_id, found.deviation))
    assert found.identity_error.max() < 1e-9 and set(found.n) == {40}


def test_whitening_of_repeated_variances_flat_directions_and_other_lengths(spark):
    cross = [[s if i == j else 0.0 for j in range(4)] for i in range(3) for s in (1.0, -1.0)]  # three equal variances, one of zero
    rows = [*enumerate(cross), (10, [1e12, 0.0]), (11, [-1e12, 1.0]), (12, []), (13, [7.0]), (14, [7.0])]
    found = whitening.whitened(vectors_of(spark, rows)).toPandas()
    assert found.groupby("vec_id").size().to_dict() == {**dict.fromkeys(range(6), 3), 10: 1, 11: 1}
    assert found.identity_error.max() < 1e-9
    assert np.allclose(found[found.vec_id < 6].explained, 1 / 3)
    assert whitening.whitened(vectors_of(spark, [(1, [1.0])]).where("false")).count() == 0


def test_characteristic_polynomial(spark):
    rng = np.random.default_rng(5)
    a = rng.integers(-10**6, 10**6, (5, 5)).astype(object)
    a = a.T @ a
    found = whitening.characteristic_polynomial(spark, a)
    roots = np.linalg.eigvalsh(a.astype(float))
    assert found[5] == 1 and -found[4] == np.trace(a)
    assert [whitening.roots_above(found, int(r * f), 0) for r in roots[1:] for f in (0.999, 1.001)] == [4, 3, 3, 2, 2, 1, 1, 0]
    assert np.allclose([float(r) for r in whitening.largest_roots(found, int(np.trace(a)), 5)], roots[::-1])
    assert whitening.largest_roots([0, 0, 9, -6, 1], 6, 4) == [3, 3]


def sentences(n):
    """Made-up texts in which every noun follows an article and every verb a noun."""
    rng = random.Random(2)
    nouns, verbs = [f"noun{i}" for i in range(40)], [f"verb{i}" for i in range(40)]
    return [" ".join(w for _ in range(30) for w in (rng.choice(["the", "a"]), rng.choice(nouns), rng.choice(verbs))) for _ in range(n)]


@pytest.mark.parametrize("held", [1 << 20, 30, 0])
def test_text_scores(spark, held):
    texts = [None, "", "The  the\tTHE", "new unseen unseen " + "x" * 100, "É é", *sentences(60), "y " * 5000 + "X" * 100, "x" * 100]
    rows = [(i, t, i % 4 == 3, 0.5) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean, score double").repartition(3)
    found = {r.doc_id: r for r in class_model.text_scores(docs, held).collect()}
    words = lambda t: [*(t or "").encode().lower().split(), None]
    counts = Counter(w for _, t, held_out, _ in rows if not held_out for w in words(t))
    total = sum(counts.values())
    assert len(found) == len(rows)
    for i, t, held_out, _ in rows:
        own = words(t)
        assert (found[i].held_out, found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (held_out, len(own), sum(counts[w] > 0 for w in own), total)
        assert found[i].base_score == pytest.approx(sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own))
    if held > 40:
        new = [i for i, t, held_out, _ in rows if held_out and 5 <= i < 65]
        assert sum(found[i].score - found[i].base_score for i in new) > 30 * len(new) * 0.5


def test_probabilities_of_the_next_word_add_up_to_one(spark):
    """All texts of no word or one, and one unseen word, share the probability that follows a text's start and then its end."""
    learned = [(i, t, False) for i, t in enumerate(["a b", "b a a", "a", "b b a", ""] * 20)]
    asked = [(1000 + i, " ".join(t), True) for i, t in enumerate([*product("abz", repeat=1), *product("abz", repeat=2)])]
    docs = spark.createDataFrame(learned + asked, "doc_id long, text string, held_out boolean")
    score = {r.text: 10 ** r.score for r in class_model.text_scores(docs).join(docs.select("doc_id", "text"), "doc_id").collect()}
    assert 0.5 < sum(p for p in score.values()) <= 1 + 1e-9


def test_text_scores_without_rows_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b", True), (2, None, True)], "doc_id long, text string, held_out boolean")
    found = class_model.text_scores(docs).collect()
    assert len(found) == 2 and all(r.train_tokens == 0 and r.n_known == 0 and r.base_score == 0 and r.score < 0 for r in found)
    assert class_model.text_scores(docs.where("false")).count() == 0


def test_words_have_keys_of_their_own():
    texts = [b"", b" a  B\tb ", b"\xc3\x89 " + b"q" * 40 + b" " + b"q" * 41, b"x", b"ab ba aab baa"]
    keys, sizes = class_model.word_keys(texts)
    assert sizes.tolist() == [0, 3, 3, 1, 4] and len(set(keys.tolist())) == 10
    assert keys[1] == keys[2] == class_model.word_keys([b"b"])[0][0]
