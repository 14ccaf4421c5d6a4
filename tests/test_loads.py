"""Season load laws and result-set decoding."""

import os

from pyspark.sql import functions as F

from scorelake.config import new_run_dir
from scorelake.operators.tables import TableStore
from scorelake.plans import basketball_loads as bl
from scorelake.plans import jobs
from scorelake.plans.shooting import load_validated_shots, shots_with_reasons, write_partitioned_shots
from scorelake.plans.zone_report import zone_shooting_report
from scorelake.sources.result_sets import decode_result_set


def test_second_season_load_changes_nothing(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    store = TableStore(spark, new_run_dir(spark, "t_season"))
    first = bl.run_season_load(spark, root, store)
    names = [r.table_name for r in first]
    assert names == ["shots_fga", "shots_fg3a", "teams", "teams_logos", "players", "players_photo", "games"]
    before = {n: sorted(map(tuple, store.read(n).collect()), key=str) for n in names}
    second = bl.run_season_load(spark, root, store)
    assert [r.rows_affected for r in second] == [0] * 7
    assert [r.rows_attempted for r in second] == [r.rows_attempted for r in first]
    for n in names:
        assert sorted(map(tuple, store.read(n).collect()), key=str) == before[n]
    assert store.spec("teams_logos").foreign_keys[0].on_delete == "CASCADE"
    from_store = zone_shooting_report(bl.stored_season_tables(store), min_attempts=3)
    from_feeds = zone_shooting_report(bl.season_tables(spark, root), min_attempts=3)
    assert from_store.count() > 0
    assert sorted(map(tuple, from_store.collect()), key=str) == sorted(map(tuple, from_feeds.collect()), key=str)


def test_result_set_pairs_cells_with_headers(spark):
    pages = spark.createDataFrame(
        [
            (1, "s", None, ["TEAM_ID", "PTS", "WL"], [["7", "100", "W"], ["8", "99"]]),
            (2, "s", None, ["TEAM_ID", "PTS", "WL", "VIDEO_AVAILABLE"], [["9", "x", "L", "1"]]),
        ],
        "page_id long, season string, fetched_at timestamp, headers array<string>, row_set array<array<string>>",
    )
    rows = decode_result_set(pages).orderBy("page_id", "row_pos").collect()
    assert [(r.team_id, r.pts, r.wl, r.video_available) for r in rows] == [(7, 100, "W", None), (8, 99, None, None), (9, None, "L", 1)]
    assert [r.row_pos for r in rows] == [0, 1, 0]


def test_result_set_is_chosen_by_name(spark):
    pages = spark.createDataFrame(
        [(1, "s", None, "Games", ["PTS"], [["100"]]), (1, "s", None, "Coaches", ["COACH"], [["Ann"]])],
        "page_id long, season string, fetched_at timestamp, result_set_name string, headers array<string>, row_set array<array<string>>",
    )
    games = decode_result_set(pages, name="Games")
    assert "coach" not in games.columns and [r.pts for r in games.collect()] == [100]


def test_team_resolution_fails_with_name(spark):
    import pytest

    teams = spark.createDataFrame([(1, "Iron Bay Rams")], "id long, full_name string")
    assert bl.resolve_team_id(teams, "bay") == 1
    with pytest.raises(ValueError, match="Nowhere"):
        bl.resolve_team_id(teams, "Nowhere")
    assert F is not None


def test_a_column_of_a_later_page_is_added_and_filled(spark, store_root):
    schema = "page_id long, season string, fetched_at timestamp, headers array<string>, row_set array<array<string>>"
    early = spark.createDataFrame([(1, bl.SEASON, None, ["TEAM_ID", "GAME_ID", "PTS"], [["7", "g1", "100"]])], schema)
    late = spark.createDataFrame([(2, bl.SEASON, None, ["TEAM_ID", "GAME_ID", "PTS", "VIDEO_AVAILABLE"], [["7", "g1", "99", "1"]])], schema)
    store = TableStore(spark, store_root)
    bl.load_games(store, "games", early)
    assert "video_available" not in store.read("games").columns
    bl.load_games(store, "games", late)
    assert [(r.pts, r.video_available) for r in store.read("games").collect()] == [(100, 1)]


def test_seasons_loaded_one_after_the_other_report_as_one(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    one = jobs.stored_seasons_zone_report(spark, root, (bl.SEASON, bl.SEASON), 3)
    want = jobs.zone_shooting_report(spark, root, min_attempts=3)
    assert sorted(map(tuple, one.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_partitioned_shots_replace_those_written_before(spark, store_root):
    shots = spark.createDataFrame([("g1", 1, "s1"), ("g2", 2, "s2")], "game_id string, team_id long, season string")
    write_partitioned_shots(shots, store_root)
    again = write_partitioned_shots(shots.filter("team_id = 2"), store_root)
    assert [tuple(r) for r in again.select("game_id", "team_id", "season").collect()] == [("g2", 2, "s2")]
    files = again.select("_metadata.file_path").distinct().collect()
    assert [r.file_path.rsplit("/", 3)[1:3] for r in files] == [["season=s2", "team_id=2"]]
    assert spark.read.parquet(store_root).count() == 1


def test_a_corrected_shot_leaves_the_quarantine(spark, store_root):
    schema = "game_id string, game_event_id long, player_id long, team_id long, season string, shot_zone_basic string, shot_made_flag long"
    teams, bio = spark.createDataFrame([(1,)], "id long"), spark.createDataFrame([(5, "s")], "player_id long, season string")
    store = TableStore(spark, store_root)
    for made, n_good in ((None, 0), (1, 1), (1, 1)):
        load_validated_shots(store, spark.createDataFrame([("g", 1, 5, 1, "s", "Mid-Range", made), ("g", 2, 6, 2, "s", None, None)], schema), teams, bio)
        assert store.read("shots").count() == n_good and store.read("quarantine").count() == 2 - n_good
    assert store.read("quarantine").first().reasons == ["missing_result", "missing_zone", "unknown_player", "unknown_team"]


def test_shots_of_a_frequent_player_stay_in_many_tasks(spark):
    shots = spark.range(400).selectExpr("id AS game_event_id", "5L AS player_id", "'s' AS season", "1L AS team_id", "'Mid-Range' AS shot_zone_basic", "1L AS shot_made_flag")
    teams, bio = spark.createDataFrame([(1,)], "id long"), spark.createDataFrame([(6, "s")], "player_id long, season string")
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        checked = shots_with_reasons(shots.repartition(4, "game_event_id"), teams, bio)
        tasks = checked.groupBy(F.spark_partition_id()).count().collect()
        assert len(tasks) == 4 and sum(r["count"] for r in tasks) == 400
        assert [tuple(r.reasons) for r in checked.select("reasons").distinct().collect()] == [("unknown_player",)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
