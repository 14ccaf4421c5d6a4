"""Player statistics over time and next to the shot chart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorelake.functions.columns import ratio
from scorelake.operators.versions import latest_per_key
from scorelake.plans.shooting import player_season_shooting

PLAYER_SEASON = ["player_id", "season"]


def season_history(bio: DataFrame) -> DataFrame:
    """Every version of a player's season statistics with the time it was valid.

    A version ends where a later fetch differs in any column.  Rows fetched at the
    same time are copies of each other and count once.
    """
    values = [c for c in bio.columns if c not in (*PLAYER_SEASON, "fetched_at")]
    fetches = bio.groupBy(*PLAYER_SEASON, "fetched_at").agg(F.min(F.struct(*values)).alias("now"))
    in_order = Window.partitionBy(*PLAYER_SEASON).orderBy("fetched_at")
    versions = fetches.withColumn("before", F.lag("now").over(in_order)).filter(~F.col("now").eqNullSafe(F.col("before")))
    next_from = F.lead("fetched_at").over(in_order)
    return versions.select(
        *PLAYER_SEASON, F.col("fetched_at").alias("valid_from"), next_from.alias("valid_to"), next_from.isNull().alias("is_current"),
        *[F.col(f"now.{c}") for c in ("player_name", "team_id", "gp", "pts", "reb", "ast", "usg_pct", "ts_pct")],
    )


def usage_vs_efficiency(shots: DataFrame, bio: DataFrame, high_usage: float = 0.25) -> DataFrame:
    """Players' usage against effective field-goal percentage, with high-usage, low-efficiency ones flagged."""
    lines = player_season_shooting(shots)
    league = lines.groupBy(F.col("season").alias("league_season")).agg(
        ratio(F.sum("made") + 0.5 * F.sum("three_made"), F.sum("attempts")).alias("league_efg_pct")
    )
    stats = latest_per_key(bio, PLAYER_SEASON, "fetched_at").select(*PLAYER_SEASON, "usg_pct", "ts_pct")
    flagged = (F.col("usg_pct") >= high_usage) & (F.col("efg_pct") < F.col("league_efg_pct"))
    return (
        lines.join(league, F.col("season").eqNullSafe(F.col("league_season")))
        .join(stats, PLAYER_SEASON, "left")
        .select(*PLAYER_SEASON, "attempts", "usg_pct", "ts_pct", "efg_pct", "league_efg_pct", F.coalesce(flagged, F.lit(False)).alias("high_usage_low_efficiency"))
    )
