"""Near-duplicate vectors and documents and repeated lines, held against brute force."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorelake.llm.components import connected_components
from scorelake.llm.embedding_dedup import link_embeddings
from scorelake.llm.line_dedup import apply_keep_bitmaps, repeated_line_bitmaps
from scorelake.llm.near_dedup import near_duplicates


def groups(n, links):
    label = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(900, i) for i in range(200, 260)] + [(5, 5), (None, 3)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 200 for i in [900, *range(200, 260)]}}


def test_vectors_match_brute_force(spark):
    random_ = np.random.default_rng(3)
    centres = random_.standard_normal((30, 24))
    rows = [c + random_.standard_normal(24) * s for c in centres for s in (0, 0.1, 0.2, 0.3)]
    rows += [rows[0], rows[0] * 3, np.zeros(24)]
    n = len(rows)
    data = [(i, [float(x) for x in v], "x") for i, v in enumerate(rows)]
    data += [(n, None, "x"), (n + 1, [1.0, None], "x"), (n + 2, [float("nan"), 1.0], "x"), (n + 3, [], "x"), (None, [1.0, 2.0], "x")]
    got = {r.id: (r.n_links, r.component_id, r.kept) for r in link_embeddings(spark.createDataFrame(data, "vec_id long, embedding array<double>, bucket string")).collect()}
    x = np.array(rows[:-1])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.95
    np.fill_diagonal(near, False)
    label = groups(n - 1, list(zip(*np.nonzero(near), strict=True)))
    want = {i: (int(near[i].sum()), label[i], label[i] == i) for i in range(n - 1)}
    want |= {i: (0, i, True) for i in range(n - 1, n + 4)} | {None: (0, None, True)}
    assert got == want and near.sum() > 100


def made_up_documents():
    """Random words; copies with some words changed, and odd rows."""
    random_ = random.Random(4)
    word = lambda: "".join(random_.choices("abcdefgh", k=5))
    texts = []
    for _ in range(25):
        base = [word() for _ in range(random_.choice([6, 40, 200]))]
        for changes in (0, 0, 1, 2, 5):
            copy = list(base)
            for _ in range(changes):
                copy[random_.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    return texts + [None, "", " \t\n", "one", "One", "one two", "é É", "x " * 5000, "x " * 5001]


def test_documents_match_brute_force(spark):
    texts = made_up_documents()
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    label = groups(len(sets), links)
    frame = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "one", 1)], "doc_id long, text string, sketch int")
    got = {r.id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(frame).collect()}
    assert got == {i: (len(s), label[i], label[i] == i) for i, s in enumerate(sets)} | {None: (1, None, True)}


def test_repeated_lines_match_brute_force(spark):
    texts = [f"Own line {i}\n  Shared LINE \r\n\n{'often' if i % 2 else 'rare ' + str(i % 9)}\noften" for i in range(24)] + [None, "", "\n\n", "shared line"]
    key = lambda line: line.strip(" \t\n\v\f\r").lower()
    counts = Counter(k for t in texts for k in {key(x) for x in (t or "").split("\n")} if k)
    rows = [(i, t, "kept") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, dropped string")
    cleaned = apply_keep_bitmaps(docs, repeated_line_bitmaps(docs), count_col="n")
    got = {r.doc_id: (r.text, r.n, r.dropped) for r in cleaned.collect()}
    for i, t in enumerate(texts):
        kept = [x for x in (t or "").split("\n") if counts[key(x)] < 10]
        assert got[i] == (None if t is None else "\n".join(kept), len((t or "").split("\n")) - len(kept), "kept")


@pytest.mark.parametrize("operator", [near_duplicates, repeated_line_bitmaps, lambda d: link_embeddings(d.select("doc_id", F.array(F.lit(1.0)).alias("text")), "doc_id", "text")])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(spark.createDataFrame([], "doc_id long, text string")).count() == 0


