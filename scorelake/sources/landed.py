"""Landed feed tables: one Parquet table per feed below a landing folder.

Readers return lazy DataFrames; Catalyst prunes columns and pushes filters
(season, team, feed path) into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Landed feeds this library reads.
FEEDS = (
    "shot_chart",
    "player_bio_stats",
    "team_list",
    "game_log_pages",
    "match_feed",
    "match_events",
    "fetch_log",
    "fixture_responses",
    "fetched_payloads",
    "refetched_payloads",
)

# Shot-chart measures and the rows each one selects.
SHOT_MEASURES = {
    "FGA": None,
    "FG3A": ("shot_type", "3PT Field Goal"),
}


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed feed table, ``{root}/{name}.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def scan_shots(
    shots: DataFrame,
    season: str | None = None,
    measure: str = "FGA",
    team_id: int = 0,
    player_id: int = 0,
) -> DataFrame:
    """Shot attempts by season, measure, team and player (id 0 means all).

    ``FGA`` is every attempt, ``FG3A`` three-point attempts only.
    """
    if measure not in SHOT_MEASURES:
        raise ValueError(f"unknown shot measure {measure!r}; known: {sorted(SHOT_MEASURES)}")
    if season is not None:
        shots = shots.filter(F.col("season") == season)
    rule = SHOT_MEASURES[measure]
    if rule is not None:
        shots = shots.filter(F.col(rule[0]) == rule[1])
    if team_id:
        shots = shots.filter(F.col("team_id") == team_id)
    if player_id:
        shots = shots.filter(F.col("player_id") == player_id)
    return shots
