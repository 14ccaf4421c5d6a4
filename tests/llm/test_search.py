"""Hard negatives, nearest vectors and spelling variants, held against brute force.

All vectors and words here are made up for the tests.
"""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorelake.llm.hard_negatives import mine_hard_negatives
from scorelake.llm.nearest import nearest_vectors
from scorelake.llm.spelling import near_words, spelling_variants

ODD = [(None, [1.0] * 8, 1, "x"), (9001, None, 1, "x"), (9002, [1.0, None] * 4, 1, "x"), (9003, [float("nan")] * 8, 1, "x"), (9004, [], 1, "x"), (9005, [float("inf")] * 8, 1, "x")]


def table(spark, vectors, labels, odd=ODD):
    rows = [(i, [float(x) for x in v], label, "x") for i, (v, label) in enumerate(zip(vectors, labels, strict=True))]
    return spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int, score string")


def clustered(n=400, size=8):
    random_ = np.random.default_rng(5)
    centres = random_.standard_normal((12, size))
    vectors = centres[random_.integers(12, size=n)] + 0.4 * random_.standard_normal((n, size))
    vectors[::9] = vectors[0]  # many exact copies, so many ties
    return vectors


def test_hard_negatives_match_brute_force(spark):
    vectors, n = clustered(), 400
    labels = [None if i % 50 == 3 else i * 7 % 4 for i in range(n)]
    got = mine_hard_negatives(table(spark, vectors, labels), F.col("vec_id") % 10 == 0, positives=3, negatives=4).collect()
    whole = np.floor(256 * vectors).astype(int)
    want = set()
    for a in range(0, n, 10):
        if labels[a] is None:
            continue
        scores = (whole @ whole[a]).tolist()
        ranked = sorted((i for i in range(n) if i != a and labels[i] is not None), key=lambda i: (-scores[i], i))
        for p in [i for i in ranked if labels[i] == labels[a]][:3]:
            window = [i for i in ranked if labels[i] != labels[a] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            want |= {(a, p, rank, i, scores[p], scores[i]) for rank, i in enumerate(window[:4], 1)}
    assert set(map(tuple, got)) == want and len(got) == len(want) > 200


def test_nearest_vectors_match_brute_force(spark):
    vectors = clustered() * np.random.default_rng(6).uniform(0.5, 2, 400)[:, None]
    vectors[::9] = vectors[0]
    vectors[7] = 0
    got = nearest_vectors(table(spark, vectors, [0] * 400), F.col("vec_id") % 4 == 0, k=10).collect()
    found = {(r.query_id, r.id): (r.rank, r.score) for r in got}
    hits = 0
    for q in range(0, 400, 4):
        scores = vectors @ vectors[q]
        best = sorted((i for i in range(400) if i not in (q, 7)), key=lambda i: (-round(scores[i], 9), i))[:10]
        hits += sum((q, i) in found for i in best)
        ranks = sorted((rank, -score, i) for (query, i), (rank, score) in found.items() if query == q)
        assert [rank for rank, _, _ in ranks] == list(range(1, 11)) and ranks == sorted(ranks, key=lambda r: r[1:])
    assert hits >= 0.9 * 1000
    assert all(abs(score - vectors[q] @ vectors[i]) < 1e-9 for (q, i), (_, score) in found.items())


def test_repeated_ids_count_once_and_few_candidates_all_come(spark):
    few = table(spark, [[1.0, 0.0], [0.0, 1.0], [1.0, 1.0]], [0, 1, 0], odd=[])
    found = nearest_vectors(few.union(few), F.lit(True)).collect()
    assert sorted((r.query_id, r.rank, r.id) for r in found) == [(0, 1, 2), (0, 2, 1), (1, 1, 2), (1, 2, 0), (2, 1, 0), (2, 2, 1)]
    assert [tuple(r)[:4] for r in mine_hard_negatives(few.union(few), F.col("vec_id") == 0, min_percent=0).collect()] == [(0, 2, 1, 1)]


def one_edit_apart(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b))) and len(b) == len(a) + 1


def test_spelling_variants_match_brute_force(spark):
    random_ = random.Random(8)
    words = {"".join(random_.choices("abé", k=random_.choice([5, 6, 7]))) for _ in range(250)} | {"aaaaaa", "aaaaa", "z" * 300, "z" * 299 + "y"}
    counts = {w: random_.choice([1, 2, 3, 4, 9, 20, 50]) for w in sorted(words)}
    spoken = [w.upper() if w.isascii() and i % 3 == 0 else w for w, n in counts.items() for i in range(n)]
    random_.shuffle(spoken)
    texts = [" 1 ".join(spoken[i : i + 40]) for i in range(0, len(spoken), 40)] + [None, "", "ab ab ab", "12,3"]
    got = spelling_variants(spark.createDataFrame([(t, "x") for t in texts], "text string, word string")).collect()
    kept = {w: n for w, n in counts.items() if n >= 3}
    near = {w: [v for v in kept if v != w and one_edit_apart(v, w)] for w in kept}
    best = {w: min(near[w], key=lambda v: (-kept[v], v)) for w in kept if near[w]}
    form = {w: v for w, v in best.items() if kept[v] >= 2 * kept[w]}

    def root(w):
        return root(form[w]) if w in form else w

    want = {(w, form.get(w), root(w), n, len(near[w]), kept.get(form.get(w))) for w, n in kept.items()}
    assert set(map(tuple, got)) == want and len(got) == len(want) and len({root(w) for w in form}) > 5


def test_large_groups_are_compared_in_blocks(spark):
    words = [f"prefix{a}{b}{c}" for a in "abcdefg" for b in "abcdefg" for c in "abcdefg"]
    found = near_words(spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long"), block_rows=20, tile_rows=16).collect()
    assert Counter(r.n_near for r in found) == {18: 343}
    assert all(r.best == words[r.most] and one_edit_apart(r.word, r.best) for r in found)


@pytest.mark.parametrize("operator", [nearest_vectors, mine_hard_negatives])
def test_tables_without_usable_rows_give_empty_results(spark, operator):
    assert operator(table(spark, [], []).limit(0), F.lit(True)).count() == 0
    assert operator(table(spark, [], []).filter("vec_id IS NOT NULL"), F.lit(True)).count() == 0
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0
