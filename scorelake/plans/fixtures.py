"""Fixture response envelopes: unwrapping and a league table.

Each envelope answers one (team, season) request, so every fixture comes back
twice, once per team; the unwrapped load keeps both copies, while the league
table counts each fixture once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.operators.versions import first_per_key
from scorelake.sources.documents import unwrap_envelopes


def fixture_rows(responses: DataFrame) -> DataFrame:
    """One flat row per returned fixture, both teams' copies kept."""
    items = unwrap_envelopes(responses)
    i = "item"
    return items.select(
        "response_id",
        "request_team",
        "request_season",
        F.col(f"{i}.fixture.id").alias("fixture_id"),
        F.col(f"{i}.fixture.date").alias("fixture_date"),
        F.col(f"{i}.fixture.venue.name").alias("venue_name"),
        F.col(f"{i}.fixture.status.short").alias("status_short"),
        F.col(f"{i}.fixture.status.elapsed").alias("elapsed"),
        F.col(f"{i}.league.round").alias("league_round"),
        F.col(f"{i}.teams.home.id").alias("home_id"),
        F.col(f"{i}.teams.home.name").alias("home_name"),
        F.col(f"{i}.teams.home.winner").alias("home_winner"),
        F.col(f"{i}.teams.away.id").alias("away_id"),
        F.col(f"{i}.teams.away.name").alias("away_name"),
        F.col(f"{i}.teams.away.winner").alias("away_winner"),
        F.col(f"{i}.goals.home").alias("home_goals"),
        F.col(f"{i}.goals.away").alias("away_goals"),
    )


def fixture_league_table(responses: DataFrame, finished: str = "FT") -> DataFrame:
    """Played, won, drawn, lost, goals and points per season and team."""
    items = unwrap_envelopes(responses).select(
        "response_id",
        F.col("item.fixture.id").alias("fixture_id"),
        F.col("item.fixture.status.short").alias("status"),
        F.col("item.league.season").alias("season"),
        F.col("item.teams.home.id").alias("home_id"),
        F.col("item.teams.away.id").alias("away_id"),
        F.col("item.goals.home").alias("home_goals"),
        F.col("item.goals.away").alias("away_goals"),
    )
    fixtures = first_per_key(items.filter(F.col("status") == finished), ["fixture_id"], ["response_id"])
    sides = fixtures.select(
        "season",
        F.explode(
            F.array(
                F.struct(F.col("home_id").alias("team_id"), F.col("home_goals").alias("gf"), F.col("away_goals").alias("ga")),
                F.struct(F.col("away_id").alias("team_id"), F.col("away_goals").alias("gf"), F.col("home_goals").alias("ga")),
            )
        ).alias("s"),
    ).select("season", "s.*")
    g = sides.groupBy("season", "team_id").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(F.col("gf") > F.col("ga")).alias("wins"),
        F.count_if(F.col("gf") == F.col("ga")).alias("draws"),
        F.count_if(F.col("gf") < F.col("ga")).alias("losses"),
        F.sum("gf").cast("bigint").alias("goals_for"),
        F.sum("ga").cast("bigint").alias("goals_against"),
    )
    return g.withColumn("points", 3 * F.col("wins") + F.col("draws"))
