"""Approximate aggregates against exact answers computed by brute force."""

import os

from pyspark.sql import functions as F

from scorelake.operators.versions import union_batches
from scorelake.plans import jobs


def test_distinct_shooters_within_five_percent(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    approx = {(r.season, r.shot_zone_basic): r.shooters for r in jobs.approx_distinct_shooters_by_zone(spark, root).collect()}
    exact = {
        (r.season, r.shot_zone_basic): r.n
        for r in jobs._t(spark, root, "shot_chart")
        .filter(F.col("shot_zone_basic").isNotNull())
        .groupBy("season", "shot_zone_basic")
        .agg(F.countDistinct("player_id").alias("n"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_distance_quantiles_satisfy_rank_bounds(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    got = {(r.season, r.shot_zone_basic): r for r in jobs.shot_distance_quantiles(spark, root).collect()}
    cur = jobs._current(spark, root).filter(F.col("shot_zone_basic").isNotNull())
    groups = cur.groupBy("season", "shot_zone_basic").agg(F.collect_list("shot_distance").alias("d")).collect()
    assert len(groups) == len(got)
    for g in groups:
        r = got[(g.season, g.shot_zone_basic)]
        n = len(g.d)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert sum(x <= v for x in g.d) >= (q - 0.01) * n
            assert sum(x >= v for x in g.d) >= (1 - q - 0.01) * n


def test_union_batches_fills_missing_columns(spark):
    a = spark.createDataFrame([(1, "x")], "k long, v string")
    b = spark.createDataFrame([(2,), (2,)], "k long")
    rows = sorted(tuple(r) for r in union_batches([a, b]).collect())
    assert rows == [(1, "x"), (2, None), (2, None)]
