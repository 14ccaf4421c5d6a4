"""Runnable jobs: each takes a session and the folder of landed feed tables.

Every job reads whole landed tables (``{data_root}/{feed}.parquet``) and
returns a DataFrame.  Jobs that store tables write into a fresh folder below
the session's shared checkpoint folder and return what they stored.
Parameters default to the values a regular run uses; where a parameter names
a team or player, the default is chosen from the data by a documented rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.config import new_run_dir
from scorelake.operators import quality
from scorelake.operators.documents import append_documents
from scorelake.operators.tables import TableStore
from scorelake.plans import basketball_loads as bl
from scorelake.plans import feeds, fixtures, football, game_log, payload_changes, payloads, players, possessions, shooting, zone_report
from scorelake.plans.basketball_loads import SEASON
from scorelake.sources.landed import read_landed
from scorelake.operators.versions import latest_per_key, tasks_for


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_landed(spark, root, name)


def _current(spark: SparkSession, root: str) -> DataFrame:
    return shooting.current_shots(_t(spark, root, "shot_chart"))


def _store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, new_run_dir(spark, label))


# -- shot analyses -------------------------------------------------------------------
SHOT_VERSION_COLUMNS = [
    "game_id", "game_event_id", "player_id", "team_id", "period", "minutes_remaining",
    "seconds_remaining", "event_type", "shot_type", "shot_zone_basic", "loc_x", "loc_y",
    "shot_made_flag", "season", "fetched_at",
]


def shot_latest_version(spark: SparkSession, data_root: str) -> DataFrame:
    return _current(spark, data_root).select(*SHOT_VERSION_COLUMNS)


def player_season_shooting(spark: SparkSession, data_root: str) -> DataFrame:
    return shooting.player_season_shooting(_current(spark, data_root))


def team_zone_shooting(spark: SparkSession, data_root: str) -> DataFrame:
    return shooting.team_zone_shooting(_current(spark, data_root))


def shot_distance_profile(spark: SparkSession, data_root: str) -> DataFrame:
    return shooting.shot_distance_profile(_current(spark, data_root))


def court_grid_heatmap(spark: SparkSession, data_root: str) -> DataFrame:
    return shooting.court_grid_heatmap(_current(spark, data_root))


def clutch_shooting(spark: SparkSession, data_root: str) -> DataFrame:
    return shooting.clutch_shooting(_current(spark, data_root))


def shooting_by_period(spark: SparkSession, data_root: str) -> DataFrame:
    return shooting.shooting_by_period(_current(spark, data_root))


def player_rolling_form(spark: SparkSession, data_root: str) -> DataFrame:
    return shooting.player_rolling_form(_current(spark, data_root))


def top_zone_shooters(spark: SparkSession, data_root: str, season: str = SEASON, min_attempts: int = 50, k: int = 5) -> DataFrame:
    return shooting.top_zone_shooters(_current(spark, data_root), season, min_attempts, k)


def player_make_streaks(spark: SparkSession, data_root: str) -> DataFrame:
    return shooting.player_make_streaks(_current(spark, data_root))


def player_team_stints(spark: SparkSession, data_root: str) -> DataFrame:
    return shooting.player_team_stints(_current(spark, data_root))


def late_arriving_shots(spark: SparkSession, data_root: str, days: int = 3) -> DataFrame:
    return shooting.late_arriving_shots(_t(spark, data_root, "shot_chart"), days)


def approx_distinct_shooters_by_zone(spark: SparkSession, data_root: str) -> DataFrame:
    return shooting.approx_distinct_shooters_by_zone(_t(spark, data_root, "shot_chart"))


def shot_distance_quantiles(spark: SparkSession, data_root: str) -> DataFrame:
    return shooting.shot_distance_quantiles(_current(spark, data_root))


def player_name_conflicts(spark: SparkSession, data_root: str) -> DataFrame:
    return shooting.player_name_conflicts(_t(spark, data_root, "shot_chart"), _t(spark, data_root, "player_bio_stats"))


def namesake_players(spark: SparkSession, data_root: str) -> DataFrame:
    return shooting.namesake_players(_t(spark, data_root, "shot_chart"), _t(spark, data_root, "player_bio_stats"))


def team_zone_trend_by_month(spark: SparkSession, data_root: str) -> DataFrame:
    return shooting.team_zone_trend_by_month(_current(spark, data_root))


def shot_selection_vs_making(spark: SparkSession, data_root: str) -> DataFrame:
    return shooting.shot_selection_vs_making(_current(spark, data_root))


def validated_shots_load(spark: SparkSession, data_root: str) -> DataFrame:
    """Store the shots that a report can use; return those set aside, with reasons."""
    store, landed = _store(spark, "validated_shots"), _t(spark, data_root, "shot_chart")
    current = shooting.current_shots(landed, tasks_for(landed))
    shooting.load_validated_shots(store, current, _t(spark, data_root, "team_list"), _t(spark, data_root, "player_bio_stats"))
    return store.read("quarantine")


def player_season_history(spark: SparkSession, data_root: str) -> DataFrame:
    return players.season_history(_t(spark, data_root, "player_bio_stats"))


def player_usage_vs_efficiency(spark: SparkSession, data_root: str, high_usage: float = 0.25) -> DataFrame:
    return players.usage_vs_efficiency(_current(spark, data_root), _t(spark, data_root, "player_bio_stats"), high_usage)


def shots_partitioned_write(spark: SparkSession, data_root: str, path: str | None = None) -> DataFrame:
    path = path or f"{new_run_dir(spark, 'shots_by_season_team')}/shots"
    written = shooting.write_partitioned_shots(_current(spark, data_root), path)
    return written.select(
        "game_id", "game_event_id", "player_id", "team_id", "season", "shot_zone_basic",
        "loc_x", "loc_y", "shot_made_flag", "fetched_at",
    )


def shot_key_duplicates(spark: SparkSession, data_root: str, keys: tuple[str, ...] = tuple(bl.SHOT_KEY)) -> DataFrame:
    return quality.key_duplicates(_t(spark, data_root, "shot_chart"), list(keys))


def reference_orphans(spark: SparkSession, data_root: str) -> DataFrame:
    shots = _t(spark, data_root, "shot_chart")
    bio = _t(spark, data_root, "player_bio_stats")
    teams = _t(spark, data_root, "team_list")
    return (
        quality.orphans(shots, "player_id", bio, "player_id", "shot_chart", "player_bio_stats")
        .unionByName(quality.orphans(shots, "team_id", teams, "id", "shot_chart", "team_list"))
        .unionByName(quality.orphans(bio, "team_id", teams, "id", "player_bio_stats", "team_list"))
    )


# -- zone report and comparisons -------------------------------------------------------
def zone_shooting_report(spark: SparkSession, data_root: str, season: str = SEASON, min_attempts: int = 20) -> DataFrame:
    return zone_report.zone_report_job(spark, data_root, season, min_attempts)


def stored_zone_shooting_report(spark: SparkSession, data_root: str, season: str = SEASON, min_attempts: int = 20) -> DataFrame:
    """Load a season into a store and report from the stored tables."""
    store = _store(spark, "season_report")
    bl.run_season_load(spark, data_root, store, season)
    return zone_report.zone_shooting_report(bl.stored_season_tables(store), min_attempts)


def stored_seasons_zone_report(
    spark: SparkSession, data_root: str, seasons: tuple[str, ...] = ("2022-23", "2023-24"), min_attempts: int = 20
) -> DataFrame:
    """Load seasons one after the other into the same tables and report from them; stored rows win."""
    store = _store(spark, "seasons_report")
    for season in seasons:
        bl.run_season_load(spark, data_root, store, season)
    return zone_report.zone_shooting_report(bl.stored_season_tables(store), min_attempts)


def expected_points_by_zone(spark: SparkSession, data_root: str, min_attempts: int = 20) -> DataFrame:
    return zone_report.expected_points_by_zone(zone_shooting_report(spark, data_root, min_attempts=min_attempts))


def _ranked_names(report: DataFrame, column: str) -> list[str]:
    """Values of ``column`` by total report attempts, most first (ties by value)."""
    rows = (
        report.groupBy(column)
        .agg(F.sum("shot_attempts").alias("n"))
        .orderBy(F.col("n").desc(), F.col(column))
        .limit(2)
        .collect()
    )
    return [r[column] for r in rows]


def _with_defaults(report: DataFrame, column: str, a: str | None, b: str | None) -> tuple[str, str]:
    """The given names, each missing one filled in with the top name that is not taken."""
    free = [name for name in _ranked_names(report, column) if name not in (a, b)]
    first = a or free.pop(0)
    return first, b or free[0]


def team_head_to_head_by_zone(spark: SparkSession, data_root: str, team_a: str | None = None, team_b: str | None = None) -> DataFrame:
    """Default teams: the two with the most report attempts."""
    report = zone_shooting_report(spark, data_root)
    if team_a is None or team_b is None:
        team_a, team_b = _with_defaults(report, "team_name", team_a, team_b)
    return zone_report.head_to_head(report, "team_name", team_a, team_b)


def player_head_to_head_by_zone(spark: SparkSession, data_root: str, player_a: str | None = None, player_b: str | None = None) -> DataFrame:
    """Default players: the two names with the most report attempts."""
    report = zone_shooting_report(spark, data_root)
    if player_a is None or player_b is None:
        player_a, player_b = _with_defaults(report, "player_name", player_a, player_b)
    return zone_report.head_to_head(report, "player_name", player_a, player_b)


def team_vs_league_by_zone(spark: SparkSession, data_root: str, team: str | None = None) -> DataFrame:
    """Default team: the one with the most report attempts."""
    report = zone_shooting_report(spark, data_root)
    team = team or _ranked_names(report, "team_name")[0]
    return zone_report.versus_league(report, "team_name", team, "team")


def player_vs_league_by_zone(spark: SparkSession, data_root: str, player: str | None = None) -> DataFrame:
    """Default player: the name with the most report attempts."""
    report = zone_shooting_report(spark, data_root)
    player = player or _ranked_names(report, "player_name")[0]
    return zone_report.versus_league(report, "player_name", player, "player")


def zone_report_table_materialize(spark: SparkSession, data_root: str, path: str | None = None) -> DataFrame:
    path = path or f"{new_run_dir(spark, 'zone_report')}/data"
    return zone_report.materialize_report(zone_shooting_report(spark, data_root), path)


def zone_report_csv_export(spark: SparkSession, data_root: str, path: str | None = None) -> DataFrame:
    path = path or f"{new_run_dir(spark, 'zone_report_csv')}/csv"
    return zone_report.export_report_csv(zone_shooting_report(spark, data_root), path)


# -- basketball loads ------------------------------------------------------------------------
def league_shots_load(spark: SparkSession, data_root: str, season: str = SEASON) -> DataFrame:
    store = _store(spark, "league_shots")
    bl.load_shots(store, "shots_fga", _t(spark, data_root, "shot_chart"), season, "FGA")
    return store.read("shots_fga")


def three_point_attempts_load(spark: SparkSession, data_root: str, season: str = SEASON) -> DataFrame:
    store = _store(spark, "three_point_attempts")
    bl.load_shots(store, "shots_fg3a", _t(spark, data_root, "shot_chart"), season, "FG3A")
    return store.read("shots_fg3a")


def team_shots_load(spark: SparkSession, data_root: str, team_name: str | None = None, season: str = SEASON) -> DataFrame:
    """Default team name: the full name of the team with the lowest id."""
    teams = _t(spark, data_root, "team_list")
    if team_name is None:
        team_name = teams.orderBy("id").select("full_name").limit(1).collect()[0][0]
    store = _store(spark, "team_shots")
    bl.load_team_shots(store, "team_shots", _t(spark, data_root, "shot_chart"), teams, team_name, season)
    return store.read("team_shots")


def teams_load(spark: SparkSession, data_root: str) -> DataFrame:
    store = _store(spark, "teams")
    bl.load_teams(store, "teams", _t(spark, data_root, "team_list"))
    return store.read("teams")


def team_logos_load(spark: SparkSession, data_root: str) -> DataFrame:
    store = _store(spark, "team_logos")
    teams = _t(spark, data_root, "team_list")
    bl.load_teams(store, "teams", teams)
    bl.load_team_logos(store, "teams_logos", teams)
    return store.read("teams_logos")


def players_season_load(spark: SparkSession, data_root: str, season: str = SEASON) -> DataFrame:
    store = _store(spark, "players")
    bl.load_players(store, "players", _t(spark, data_root, "player_bio_stats"), season)
    return store.read("players")


def player_photos_load(spark: SparkSession, data_root: str, season: str = SEASON) -> DataFrame:
    store = _store(spark, "player_photos")
    bio = _t(spark, data_root, "player_bio_stats")
    bl.load_players(store, "players", bio, season)
    bl.load_player_photos(store, "players_photo", bio, season)
    return store.read("players_photo")


def game_log_load(spark: SparkSession, data_root: str, season: str = SEASON) -> DataFrame:
    store = _store(spark, "games")
    bl.load_games(store, "games", _t(spark, data_root, "game_log_pages"), season)
    games = store.read("games")
    # The table has this column only once a page brought it.
    return games if "video_available" in games.columns else games.withColumn("video_available", F.lit(None).cast("bigint"))


def season_relational_load(spark: SparkSession, data_root: str, season: str = SEASON) -> DataFrame:
    return bl.season_load_counts(spark, data_root, new_run_dir(spark, "season_load"), season)


def keyless_shot_append(spark: SparkSession, data_root: str, season: str = SEASON, runs: int = 2) -> DataFrame:
    store = _store(spark, "keyless_shots")
    batch = bl.shot_batch(_t(spark, data_root, "shot_chart"), season).select(
        "game_id", "game_event_id", "player_id", "team_id", "period", "minutes_remaining",
        "seconds_remaining", "shot_zone_basic", "loc_x", "loc_y", "shot_made_flag", "season",
        "fetched_at", "points_per_shot",
    )
    for _ in range(runs):
        store.load("shots", batch)
    return store.read("shots")


def player_shots_snapshot(spark: SparkSession, data_root: str, player_id: int = 880001, season: str = SEASON) -> DataFrame:
    store = _store(spark, "player_shots")
    shots = _t(spark, data_root, "shot_chart")
    rows = shots.filter((F.col("player_id") == player_id) & (F.col("season") == season))
    append_documents(store, "player_shots", rows)
    return store.read("player_shots")


def cascade_delete_players(spark: SparkSession, data_root: str, min_games: int = 10, season: str = SEASON) -> DataFrame:
    """Delete stored players with fewer than ``min_games`` games; photos cascade."""
    store = _store(spark, "cascade")
    bio = _t(spark, data_root, "player_bio_stats")
    bl.load_players(store, "players", bio, season)
    bl.load_player_photos(store, "players_photo", bio, season)
    doomed = store.read("players").filter(F.col("gp") < min_games).select("player_id")
    quality.cascade_delete(store, "players", doomed, ["players_photo"])
    return store.read("players_photo")


# -- game log -------------------------------------------------------------------------------
def game_log_rows_union(spark: SparkSession, data_root: str) -> DataFrame:
    return game_log.game_log_rows_union(_t(spark, data_root, "game_log_pages"))


def _games(spark: SparkSession, root: str) -> DataFrame:
    return bl.current_game_log(_t(spark, root, "game_log_pages"))


def team_standings(spark: SparkSession, data_root: str) -> DataFrame:
    return game_log.team_standings(_games(spark, data_root))


def home_away_splits(spark: SparkSession, data_root: str) -> DataFrame:
    return game_log.home_away_splits(_games(spark, data_root))


def team_games_scan(spark: SparkSession, data_root: str, team_id: int = 1710000007) -> DataFrame:
    return game_log.team_games(_t(spark, data_root, "game_log_pages"), team_id)


def shot_game_log_reconciliation(spark: SparkSession, data_root: str) -> DataFrame:
    return game_log.shot_game_log_reconciliation(_current(spark, data_root), _games(spark, data_root))


def team_elo_ratings(spark: SparkSession, data_root: str) -> DataFrame:
    return game_log.team_elo_ratings(_games(spark, data_root))


# -- football ----------------------------------------------------------------------------------
def match_latest_version(spark: SparkSession, data_root: str) -> DataFrame:
    feed = latest_per_key(_t(spark, data_root, "match_feed"), ["match_id"], "last_updated")
    return feed.select(
        "match_id",
        F.col("competition.competition_id").alias("competition_id"),
        F.col("season.season_id").alias("season_id"),
        "match_date",
        F.col("home_team.home_team_name").alias("home_team_name"),
        F.col("away_team.away_team_name").alias("away_team_name"),
        "home_score",
        "away_score",
        "match_status",
        "last_updated",
    )


def competition_matches_and_shots_load(
    spark: SparkSession, data_root: str, competition_id: int = football.COMPETITION, season_id: int = football.SEASON_ID, event_type: str = football.EVENT_TYPE
) -> DataFrame:
    store = _store(spark, "competition")
    football.load_competition(
        spark, store, _t(spark, data_root, "match_feed"), _t(spark, data_root, "match_events"),
        competition_id, season_id, event_type,
    )
    return football.stored_events(store)


def event_load_outcomes(
    spark: SparkSession, data_root: str, competition_id: int = football.COMPETITION, season_id: int = football.SEASON_ID, event_type: str = football.EVENT_TYPE
) -> DataFrame:
    store = _store(spark, "competition_outcomes")
    report = football.load_competition(
        spark, store, _t(spark, data_root, "match_feed"), _t(spark, data_root, "match_events"),
        competition_id, season_id, event_type,
    )
    return report.outcomes


def single_match_load(spark: SparkSession, data_root: str, match_id: int | None = None, event_type: str = football.EVENT_TYPE) -> DataFrame:
    """Default match: the lowest match id of the competition season's feed."""
    feed = _t(spark, data_root, "match_feed")
    if match_id is None:
        from scorelake.sources.documents import matches_of

        match_id = matches_of(feed, football.COMPETITION, football.SEASON_ID).agg(F.min("match_id")).collect()[0][0]
    store = _store(spark, "single_match")
    if match_id is not None:
        football.load_single_match(store, feed, _t(spark, data_root, "match_events"), int(match_id), event_type=event_type)
    if not store.exists("events"):
        return football.loaded_event_view(
            football.reshape_event_documents(football.typed_events(_t(spark, data_root, "match_events"), event_type).limit(0))
        )
    return football.stored_events(store)


def match_events_load(spark: SparkSession, data_root: str, event_type: str = football.EVENT_TYPE) -> DataFrame:
    store = _store(spark, "match_events")
    football.load_match_events(store, "events", _t(spark, data_root, "match_events"), event_type)
    return football.stored_events(store)


def flat_match_snapshot(spark: SparkSession, data_root: str, competition_id: int = football.COMPETITION, season_id: int = football.SEASON_ID) -> DataFrame:
    store = _store(spark, "flat_matches")
    return football.snapshot(store, "matches_flat", football.flat_matches(_t(spark, data_root, "match_feed"), competition_id, season_id))


def flat_event_snapshot(
    spark: SparkSession, data_root: str, competition_id: int = football.COMPETITION, season_id: int = football.SEASON_ID, event_type: str | None = None
) -> DataFrame:
    store = _store(spark, "flat_events")
    flat = football.flat_events(_t(spark, data_root, "match_feed"), _t(spark, data_root, "match_events"), competition_id, season_id, event_type)
    return football.snapshot(store, "events_flat", flat)


def fixture_envelope_load(spark: SparkSession, data_root: str) -> DataFrame:
    store = _store(spark, "fixtures")
    return football.snapshot(store, "fixtures", fixtures.fixture_rows(_t(spark, data_root, "fixture_responses")))


def fixture_league_table(spark: SparkSession, data_root: str) -> DataFrame:
    return fixtures.fixture_league_table(_t(spark, data_root, "fixture_responses"))


def match_shot_xg_summary(spark: SparkSession, data_root: str) -> DataFrame:
    return football.match_shot_xg_summary(_t(spark, data_root, "match_events"))


def player_xg_vs_goals(spark: SparkSession, data_root: str) -> DataFrame:
    return football.player_xg_vs_goals(_t(spark, data_root, "match_events"))


def pass_completion_by_team(spark: SparkSession, data_root: str) -> DataFrame:
    return football.pass_completion_by_team(_t(spark, data_root, "match_events"))


def pass_network_edges(spark: SparkSession, data_root: str) -> DataFrame:
    return football.pass_network_edges(_t(spark, data_root, "match_events"))


def possession_summary(spark: SparkSession, data_root: str) -> DataFrame:
    return football.possession_summary(_t(spark, data_root, "match_events"))


def event_location_violations(spark: SparkSession, data_root: str) -> DataFrame:
    return quality.location_violations(_t(spark, data_root, "match_events"))


def event_file_integrity(spark: SparkSession, data_root: str) -> DataFrame:
    return football.event_file_integrity(_t(spark, data_root, "match_events"))


def missing_event_feeds(spark: SparkSession, data_root: str) -> DataFrame:
    return football.missing_event_feeds(
        _t(spark, data_root, "match_feed"), _t(spark, data_root, "match_events"), _t(spark, data_root, "fetch_log")
    )


def pressure_effect_on_shots(spark: SparkSession, data_root: str) -> DataFrame:
    return possessions.pressure_effect_on_shots(_t(spark, data_root, "match_events"))


def shot_sequences_to_goal(spark: SparkSession, data_root: str) -> DataFrame:
    return possessions.shot_sequences(_t(spark, data_root, "match_events"))


def player_expected_threat(spark: SparkSession, data_root: str) -> DataFrame:
    return possessions.player_expected_threat(_t(spark, data_root, "match_events"), f"{new_run_dir(spark, 'threat')}/grid")


# -- fetched payloads ---------------------------------------------------------------------------
def payload_refetch_verification(spark: SparkSession, data_root: str) -> DataFrame:
    return payloads.refetch_verification(_t(spark, data_root, "fetched_payloads"))


def _all_payloads(spark: SparkSession, data_root: str) -> DataFrame:
    return _t(spark, data_root, "fetched_payloads").unionByName(_t(spark, data_root, "refetched_payloads"))


def event_file_arrival_status(spark: SparkSession, data_root: str, event_type: str = football.EVENT_TYPE) -> DataFrame:
    return payloads.event_file_arrival_status(_all_payloads(spark, data_root), event_type)


def payload_field_drift(spark: SparkSession, data_root: str) -> DataFrame:
    return payload_changes.field_drift(_all_payloads(spark, data_root))


def lineup_revision_report(spark: SparkSession, data_root: str) -> DataFrame:
    return payload_changes.document_revisions(_all_payloads(spark, data_root))


def player_vs_published_averages(spark: SparkSession, data_root: str) -> DataFrame:
    return payloads.player_vs_published_averages(_t(spark, data_root, "fetched_payloads"))


def competition_payload_load(spark: SparkSession, data_root: str) -> DataFrame:
    """Store the default competition season's matches and shots from fetched bodies; return the shots."""
    store = _store(spark, "payloads")
    payloads.load_competition_payloads(store, _t(spark, data_root, "fetched_payloads"))
    return football.stored_events(store)


# -- feeds --------------------------------------------------------------------------------------
def feed_paths_for_keys(spark: SparkSession, data_root: str) -> DataFrame:
    return feeds.feed_paths_for_keys(_t(spark, data_root, "match_feed"))


def fetch_retry_summary(spark: SparkSession, data_root: str) -> DataFrame:
    return feeds.fetch_retry_summary(_t(spark, data_root, "fetch_log"))


def table_preview(spark: SparkSession, data_root: str, n: int = 10) -> DataFrame:
    return feeds.table_preview(_t(spark, data_root, "team_list"), "id", n)


# -- networks and models ----------------------------------------------------------------------
def pass_network_rank(spark: SparkSession, data_root: str) -> DataFrame:
    return football.pass_network_rank(_t(spark, data_root, "match_events"))


def shot_make_probability_model(spark: SparkSession, data_root: str, train_season: str = "2022-23", score_season: str = SEASON) -> DataFrame:
    from scorelake.plans import models

    return models.shot_make_probability(_current(spark, data_root), train_season, score_season)


def goal_probability_model(spark: SparkSession, data_root: str) -> DataFrame:
    from scorelake.plans import models

    return models.goal_probability(_t(spark, data_root, "match_events"))


def player_shot_profile_clusters(spark: SparkSession, data_root: str, k: int = 5) -> DataFrame:
    from scorelake.plans import models

    return models.player_shot_profile_clusters(_current(spark, data_root), k)


# -- streaming ----------------------------------------------------------------------------------
def match_events_stream_load(spark: SparkSession, data_root: str, event_type: str = football.EVENT_TYPE, files_per_batch: int = 1) -> DataFrame:
    """Stream the landed event files through the incremental event load until
    everything landed is read; return the stored events."""
    from scorelake.streaming.event_stream import landed_stream, start_event_stream

    run = new_run_dir(spark, "event_stream")
    store = TableStore(spark, f"{run}/store")
    schema = _t(spark, data_root, "match_events").schema
    source = landed_stream(spark, f"{data_root}/match_events.parquet*", schema, files_per_batch)
    start_event_stream(source, store, f"{run}/checkpoint", "events", event_type).awaitTermination()
    if not store.exists("events"):
        return football.loaded_event_view(
            football.reshape_event_documents(football.typed_events(_t(spark, data_root, "match_events"), event_type).limit(0))
        )
    return football.stored_events(store)


def shot_chart_stream_counts(spark: SparkSession, data_root: str, files_per_batch: int = 1) -> DataFrame:
    """Stream landed shot rows into running counts per player, season and zone."""
    from scorelake.streaming.shot_counts import shot_counts, start_shot_count_stream
    from scorelake.streaming.event_stream import landed_stream

    run = new_run_dir(spark, "shot_stream")
    schema = _t(spark, data_root, "shot_chart").schema
    source = landed_stream(spark, f"{data_root}/shot_chart.parquet*", schema, files_per_batch)
    start_shot_count_stream(source, f"{run}/counts", f"{run}/checkpoint").awaitTermination()
    return shot_counts(spark, f"{run}/counts")
