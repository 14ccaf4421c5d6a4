"""PageRank against a direct linear solve; models produce probabilities that
beat a constant guess; partition count does not change results."""

import os

import numpy as np

from scorelake.plans import football, jobs


def test_pagerank_matches_linear_solve(spark):
    pdf_edges = [(1, 10, 11, 3), (1, 11, 10, 1), (1, 11, 12, 1), (1, 12, 12, 2), (1, 13, 10, 1)]
    import pandas as pd

    pdf = pd.DataFrame(pdf_edges, columns=["team_id", "passer_id", "recipient_id", "w"])
    got = football._pagerank(pdf).set_index("player_id")["rank"]
    nodes = [10, 11, 12, 13]
    n, d = len(nodes), 0.85
    m = np.zeros((n, n))
    for _, u, v, w in pdf_edges:
        m[nodes.index(u), nodes.index(v)] += w
    m = m / m.sum(axis=1, keepdims=True)
    # PR = (1-d)/N + d * PR @ M  (every node here has out-edges)
    pr = np.linalg.solve(np.eye(n) - d * m.T, np.full(n, (1 - d) / n))
    assert np.allclose(got.loc[nodes].to_numpy(), pr / pr.sum(), atol=1e-10)


def test_pass_network_rank_sums_to_one_per_team(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    ranks = jobs.pass_network_rank(spark, root).groupBy("team_id").sum("rank").collect()
    assert ranks and all(abs(r[1] - 1.0) < 1e-9 for r in ranks)


def test_shot_model_beats_base_rate(spark, data_root):
    from pyspark.sql import functions as F

    root = os.path.join(data_root, "sf0.01")
    scored = jobs.shot_make_probability_model(spark, root)
    cur = jobs.shot_latest_version(spark, root)
    train_rate = cur.filter((F.col("season") == "2022-23") & F.col("shot_made_flag").isNotNull()).agg(
        F.avg("shot_made_flag")
    ).collect()[0][0]
    j = scored.join(cur.filter(F.col("shot_made_flag").isNotNull()), ["game_id", "game_event_id"])
    y, p = F.col("shot_made_flag"), F.col("p_made")
    def ll(q):
        return -(y * F.log(q) + (1 - y) * F.log(1 - q))

    r = j.agg(F.avg(ll(p)).alias("m"), F.avg(ll(F.lit(train_rate))).alias("b"), F.min(p), F.max(p)).collect()[0]
    assert 0.0 <= r[2] and r[3] <= 1.0
    assert r["m"] < r["b"]


def test_results_do_not_depend_on_partition_count(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(map(tuple, jobs.zone_shooting_report(spark, root).collect()), key=str)
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(map(tuple, jobs.zone_shooting_report(spark, root).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert a == b
