"""Zone report semantics on small hand-built tables."""

from pyspark.sql import functions as F

from scorelake.plans.basketball_loads import SeasonTables
from scorelake.plans.zone_report import REPORT_COLUMNS, head_to_head, versus_league, zone_shooting_report


def _shots(spark, rows):
    return spark.createDataFrame(rows, "player_id long, team_id long, shot_zone_basic string, shot_made_flag long").withColumn(
        "points_per_shot", F.when(F.col("shot_zone_basic").contains("3"), 3).otherwise(2).cast("bigint")
    )


def _tables(spark, shots):
    # made-up players and teams for the test
    players = spark.createDataFrame(
        [(1, "Ann Reyes", 70), (2, "Bo Lind", 60), (3, "Bo Lind", 50), (4, "Cy Moss", 40)],
        "player_id long, player_name string, gp long",
    )
    photos = spark.createDataFrame([(1, "p1"), (3, "p3")], "player_id long, photo_url string")
    teams = spark.createDataFrame([(10, "Team Ten")], "id long, full_name string")
    logos = spark.createDataFrame([(10, "l10")], "id long, primary_logo_url string")
    return SeasonTables(shots, players, photos, teams, logos)


def test_threshold_counts_and_nulls(spark):
    rows = [(1, 10, "Mid-Range", 1)] * 7 + [(1, 10, "Mid-Range", 0)] * 13 + [(1, 10, "Mid-Range", None)]
    rows += [(4, 10, "Mid-Range", 1)] * 20 + [(99, 10, "Mid-Range", 1)] * 30 + [(1, 77, "Mid-Range", 1)] * 30
    out = zone_shooting_report(_tables(spark, _shots(spark, rows))).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.player_name, r.shot_attempts, r.shots_made) == ("Ann Reyes", 21, 7)
    assert abs(r.shooting_percentage - 1 / 3) < 1e-12
    assert (r.team_name, r.games_played, r.points_per_shot, r.player_photo, r.team_logo) == ("Team Ten", 70, 2, "p1", "l10")


def test_namesakes_merge_and_lowest_id_attributes(spark):
    rows = [(2, 10, "Left Corner 3", 1)] * 11 + [(3, 10, "Left Corner 3", 0)] * 11
    out = zone_shooting_report(_tables(spark, _shots(spark, rows))).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.player_name, r.shot_attempts, r.shots_made, r.games_played, r.player_photo) == ("Bo Lind", 22, 11, 60, None)
    assert r.points_per_shot == 3


def test_sorted_by_percentage_and_columns(spark):
    rows = [(1, 10, "Mid-Range", 1)] * 25 + [(4, 10, "Mid-Range", 0)] * 25 + [(4, 10, "Mid-Range", 1)] * 5
    report = zone_shooting_report(_tables(spark, _shots(spark, rows)))
    assert report.columns == REPORT_COLUMNS
    pct = [r.shooting_percentage for r in report.collect()]
    assert pct == sorted(pct, reverse=True)


def test_comparisons_use_ratio_of_sums(spark):
    report = spark.createDataFrame(
        [("A", "T1", "Mid-Range", 10, 1, 2), ("B", "T1", "Mid-Range", 90, 45, 2), ("C", "T2", "Mid-Range", 100, 20, 2),
         ("C", "T2", None, 100, 20, 2)],
        "player_name string, team_name string, shot_zone_basic string, shot_attempts long, shots_made long, points_per_shot long",
    )
    h2h = head_to_head(report, "team_name", "T1", "T2").collect()
    assert len(h2h) == 1
    assert abs(h2h[0].a_percentage - 0.46) < 1e-12 and abs(h2h[0].a_expected_points - 0.92) < 1e-12
    vs = versus_league(report, "team_name", "T2", "team").collect()[0]
    assert vs.league_attempts == 200 and abs(vs.league_percentage - 66 / 200) < 1e-12
    assert abs(vs.percentage_diff - (0.2 - 0.33)) < 1e-12
