"""Basketball loads: shots, teams, logos, players, photos and game log.

Each load builds its batch from a landed feed, then creates or evolves the
stored table and inserts under its declared key (see ``operators.tables``).
The batch builders are plain DataFrame functions, so a report can also run
directly on "what one load would store" without writing anything.

Keys (defaults of the season load):

* shots: player, team, period, clock and court location -- no game id, so two
  shots of different games at the same spot and clock collide and the first
  one wins;
* teams and logos: team id; players and photos: player id (no season, so a
  later season never refreshes a stored player); games: game and team.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.functions.columns import (
    LOGO_BASE,
    LOGO_KINDS,
    PHOTO_BASE,
    logo_url,
    photo_url,
    points_per_shot,
)
from scorelake.operators.keyed_tables import KeyedTable
from scorelake.operators.tables import (
    ForeignKey,
    LoadResult,
    TableStore,
    insert_ignore,
    load_results_frame,
)
from scorelake.sources.landed import read_landed, scan_shots
from scorelake.sources.result_sets import GAME_LOG_HEADERS, decode_result_set

SEASON = "2023-24"
SHOT_KEY = ["player_id", "team_id", "period", "minutes_remaining", "seconds_remaining", "loc_x", "loc_y"]
SHOT_ORDER = ["fetched_at", "game_id", "game_event_id"]
GAME_KEY = ["game_id", "team_id"]
GAME_ORDER = ["fetched_at", "page_id", "row_pos"]


# -- batches -------------------------------------------------------------------
def shot_batch(shot_chart: DataFrame, season: str = SEASON, measure: str = "FGA", team_id: int = 0) -> DataFrame:
    """Shots of a season and measure with each shot's point value."""
    return scan_shots(shot_chart, season, measure, team_id).withColumn(
        "points_per_shot", points_per_shot("shot_zone_basic")
    )


def player_batch(bio: DataFrame, season: str = SEASON) -> DataFrame:
    return bio.filter(F.col("season") == season)


def photo_batch(bio: DataFrame, season: str = SEASON, base: str = PHOTO_BASE) -> DataFrame:
    return player_batch(bio, season).select(
        "player_id", photo_url("player_id", base).alias("photo_url")
    )


def logo_batch(teams: DataFrame, base: str = LOGO_BASE) -> DataFrame:
    return teams.select(
        "id", *[logo_url("id", kind, base).alias(f"{kind}_logo_url") for kind in LOGO_KINDS]
    )


def game_log_rows(pages: DataFrame, season: str | None = None) -> DataFrame:
    """Decoded game-log rows with their page id, landing time and position."""
    if season is not None:
        pages = pages.filter(F.col("season") == season)
    return decode_result_set(pages, headers=GAME_LOG_HEADERS).drop("season")


def game_log_batch(pages: DataFrame, season: str = SEASON) -> DataFrame:
    return game_log_rows(pages, season)


def current_game_log(pages: DataFrame, season: str | None = None) -> DataFrame:
    """One decoded row per game and team, from the earliest fetched page."""
    return insert_ignore(None, game_log_rows(pages, season), GAME_KEY, GAME_ORDER).drop(*GAME_ORDER)


# -- what one load stores on an empty target -------------------------------------
@dataclass
class SeasonTables:
    """The five tables the zone report reads, as one season load stores them."""

    shots: DataFrame
    players: DataFrame
    photos: DataFrame
    teams: DataFrame
    logos: DataFrame


def season_tables(spark: SparkSession, data_root: str, season: str = SEASON) -> SeasonTables:
    shot_chart = read_landed(spark, data_root, "shot_chart")
    bio = read_landed(spark, data_root, "player_bio_stats")
    teams = read_landed(spark, data_root, "team_list")
    return SeasonTables(
        shots=insert_ignore(None, shot_batch(shot_chart, season), SHOT_KEY, SHOT_ORDER),
        players=insert_ignore(None, player_batch(bio, season), ["player_id"], ["fetched_at"]),
        photos=insert_ignore(None, photo_batch(bio, season), ["player_id"], ["photo_url"]),
        teams=insert_ignore(None, teams, ["id"], ["id"]),
        logos=insert_ignore(None, logo_batch(teams), ["id"], ["id"]),
    )


def stored_season_tables(store: TableStore) -> SeasonTables:
    """The same five tables read back from a store the season load wrote."""
    return SeasonTables(
        shots=store.read("shots_fga"),
        players=store.read("players"),
        photos=store.read("players_photo"),
        teams=store.read("teams"),
        logos=store.read("teams_logos"),
    )


# -- loads ---------------------------------------------------------------------------
def load_shots(
    store: TableStore,
    table: str,
    shot_chart: DataFrame,
    season: str = SEASON,
    measure: str = "FGA",
    team_id: int = 0,
) -> LoadResult:
    """League-wide (or one team's) shots of a season into a keyed table."""
    return store.load(table, shot_batch(shot_chart, season, measure, team_id), SHOT_KEY, order=SHOT_ORDER)


def large_shot_table(spark: SparkSession, name: str) -> KeyedTable:
    """A catalog table for the shots of many seasons, with one folder per team.

    A team's load then reads and rewrites no other team's shots.
    """
    return KeyedTable(spark, name, tuple(SHOT_KEY), "team_id")


def resolve_team_id(teams: DataFrame, name: str) -> int:
    """The lowest team id whose full name contains ``name``, case ignored.

    Reads one value; raises naming ``name`` when no team matches.
    """
    hit = (
        teams.filter(F.lower(F.col("full_name")).contains(name.lower()))
        .agg(F.min("id").alias("id"))
        .collect()[0]["id"]
    )
    if hit is None:
        raise ValueError(f"no team matches {name!r}")
    return int(hit)


def load_team_shots(
    store: TableStore, table: str, shot_chart: DataFrame, teams: DataFrame, team_name: str, season: str = SEASON, measure: str = "FGA"
) -> LoadResult:
    team_id = resolve_team_id(teams, team_name)
    return load_shots(store, table, shot_chart, season, measure, team_id)


def load_teams(store: TableStore, table: str, teams: DataFrame) -> LoadResult:
    return store.load(table, teams, ["id"], order=["id"])


def load_team_logos(store: TableStore, table: str, teams: DataFrame, base: str = LOGO_BASE, parent: str = "teams") -> LoadResult:
    ref = ForeignKey("id", parent, "id", "CASCADE")
    return store.load(table, logo_batch(teams, base), ["id"], [ref], order=["id"])


def load_players(store: TableStore, table: str, bio: DataFrame, season: str = SEASON) -> LoadResult:
    return store.load(table, player_batch(bio, season), ["player_id"], order=["fetched_at"])


def load_player_photos(
    store: TableStore, table: str, bio: DataFrame, season: str = SEASON, base: str = PHOTO_BASE, parent: str = "players"
) -> LoadResult:
    ref = ForeignKey("player_id", parent, "player_id", "CASCADE")
    return store.load(table, photo_batch(bio, season, base), ["player_id"], [ref], order=["photo_url"])


def load_games(store: TableStore, table: str, pages: DataFrame, season: str = SEASON) -> LoadResult:
    batch = game_log_batch(pages, season)
    return store.load(table, batch, GAME_KEY, order=GAME_ORDER, order_only=GAME_ORDER)


def run_season_load(spark: SparkSession, data_root: str, store: TableStore, season: str = SEASON) -> list[LoadResult]:
    """The seven season loads, parents before children.

    A failing load raises and stops the later ones; every load is idempotent,
    so the remedy is to run the whole sequence again.
    """
    shot_chart = read_landed(spark, data_root, "shot_chart")
    teams = read_landed(spark, data_root, "team_list")
    bio = read_landed(spark, data_root, "player_bio_stats")
    pages = read_landed(spark, data_root, "game_log_pages")
    return [
        load_shots(store, "shots_fga", shot_chart, season, "FGA"),
        load_shots(store, "shots_fg3a", shot_chart, season, "FG3A"),
        load_teams(store, "teams", teams),
        load_team_logos(store, "teams_logos", teams),
        load_players(store, "players", bio, season),
        load_player_photos(store, "players_photo", bio, season),
        load_games(store, "games", pages, season),
    ]


def season_load_counts(spark: SparkSession, data_root: str, store_root: str, season: str = SEASON) -> DataFrame:
    """Run the season load into ``store_root`` and return one count row per table."""
    return load_results_frame(spark, run_season_load(spark, data_root, TableStore(spark, store_root), season))
