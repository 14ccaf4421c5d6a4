"""Game-log analyses: standings, home/away splits, one team's games,
reconciliation with the shot chart and Elo ratings.

All start from the decoded game log with one row per game and team, taken
from the earliest fetched page.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorelake.config import shared_dir
from scorelake.functions.columns import ratio
from scorelake.plans.basketball_loads import GAME_KEY, GAME_ORDER, game_log_rows
from scorelake.operators.versions import first_per_key
from scorelake.sources.result_sets import GAME_LOG_TYPES

UNION_COLUMNS = [
    "page_id", "row_pos", "season_id", "team_id", "game_id", "game_date", "matchup", "wl",
    "fgm", "fga", "fg3m", "fg3a", "pts", "plus_minus", "video_available",
]


def game_log_rows_union(pages: DataFrame) -> DataFrame:
    """Every decoded row of every page (repeats kept), aligned by column name."""
    rows = game_log_rows(pages)
    return rows.select(*[F.col(c) if c in rows.columns else F.lit(None).cast(GAME_LOG_TYPES.get(c, "string")).alias(c) for c in UNION_COLUMNS])


def team_standings(games: DataFrame) -> DataFrame:
    """Wins, losses, win percentage, scoring and rank per season and team."""
    g = (
        games.filter(F.col("wl").isNotNull())
        .groupBy("season_id", "team_id")
        .agg(
            F.count_if(F.col("wl") == "W").alias("wins"),
            F.count_if(F.col("wl") == "L").alias("losses"),
            F.avg("pts").alias("avg_pts"),
            F.avg("plus_minus").alias("avg_plus_minus"),
        )
        .withColumn("games", F.col("wins") + F.col("losses"))
        .withColumn("win_pct", ratio("wins", "games"))
    )
    # rank() = 1 + number of teams of the season with a strictly higher win_pct
    rank = F.rank().over(Window.partitionBy("season_id").orderBy(F.col("win_pct").desc_nulls_last()))
    return g.select(
        "season_id", "team_id", "games", "wins", "losses", "win_pct", "avg_pts", "avg_plus_minus",
        rank.cast("int").alias("rank"),
    )


def home_away_splits(games: DataFrame) -> DataFrame:
    played = games.filter(F.col("wl").isNotNull())
    home = F.col("matchup").contains(" vs. ")
    away = F.col("matchup").contains(" @ ")
    win = F.col("wl") == "W"
    g = played.groupBy("season_id", "team_id").agg(
        F.count_if(home).alias("home_games"),
        F.count_if(home & win).alias("home_wins"),
        F.avg(F.when(home, F.col("pts"))).alias("home_avg_pts"),
        F.count_if(away).alias("away_games"),
        F.count_if(away & win).alias("away_wins"),
        F.avg(F.when(away, F.col("pts"))).alias("away_avg_pts"),
    )
    return g


def team_games(pages: DataFrame, team_id: int) -> DataFrame:
    """All games of one team across seasons, one row per game id."""
    rows = game_log_rows(pages).filter(F.col("team_id") == team_id)
    first = first_per_key(rows, ["game_id"], GAME_ORDER)
    return first.select("game_id", "season_id", "game_date", "matchup", "wl", "pts", "plus_minus")


def shot_game_log_reconciliation(shots: DataFrame, games: DataFrame) -> DataFrame:
    """Shot-chart attempts and makes against the box score, per game and team."""
    shot_side = shots.groupBy("game_id", "team_id").agg(
        F.count(F.lit(1)).alias("shot_fga"), F.count_if(F.col("shot_made_flag") == 1).alias("shot_fgm")
    )
    log_side = games.select("game_id", "team_id", F.col("fga").alias("log_fga"), F.col("fgm").alias("log_fgm"))
    j = shot_side.join(log_side, GAME_KEY, "full_outer")
    return j.select(
        "game_id", "team_id", "shot_fga", "shot_fgm", "log_fga", "log_fgm",
        (F.col("shot_fga") - F.col("log_fga")).alias("fga_diff"),
        (F.col("shot_fgm") - F.col("log_fgm")).alias("fgm_diff"),
    )


# -- Elo ratings ---------------------------------------------------------------------
ELO_START = 1500.0
ELO_K = 20.0
ELO_SCALE = 400.0


def decided_games(games: DataFrame) -> DataFrame:
    """One row per game with exactly two team rows, one win and one loss."""
    return (
        games.groupBy("game_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("game_date").alias("game_date"),
            F.max_by("team_id", F.col("wl") == "W").alias("winner"),
            F.max_by("team_id", F.col("wl") == "L").alias("loser"),
            F.count_if(F.col("wl") == "W").alias("w"),
            F.count_if(F.col("wl") == "L").alias("l"),
        )
        .filter((F.col("n") == 2) & (F.col("w") == 1) & (F.col("l") == 1))
        .select("game_id", "game_date", "winner", "loser")
    )


def _elo(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rating: dict[int, float] = {}
    played: dict[int, int] = {}
    for w, l in (pair for batch in batches for pair in zip(batch["winner"], batch["loser"], strict=True)):
        rw, rl = rating.get(w, ELO_START), rating.get(l, ELO_START)
        ew = 1.0 / (1.0 + 10.0 ** ((rl - rw) / ELO_SCALE))
        rating[w] = rw + ELO_K * (1.0 - ew)
        rating[l] = rl + ELO_K * (0.0 - (1.0 - ew))
        played[w] = played.get(w, 0) + 1
        played[l] = played.get(l, 0) + 1
    yield pd.DataFrame(
        {"team_id": list(rating), "rating": list(rating.values()), "games": [played[t] for t in rating]}
    )


def leagues(games: DataFrame) -> DataFrame:
    """``team_id, league``: the lowest id of all teams that a chain of ``winner, loser`` games connects.

    Every pass takes the lowest league among a team's opponents and then that league's own,
    so the number of passes grows with the logarithm of the longest chain.
    """
    shared_dir(games.sparkSession)  # where checkpoints go
    pair = lambda a, b: games.select(F.col(a).alias("team_id"), F.col(b).alias("opponent"))
    met = pair("winner", "loser").unionByName(pair("loser", "winner")).distinct().checkpoint()
    found = met.groupBy("team_id").agg(F.least("team_id", F.min("opponent")).alias("league")).checkpoint()
    while True:
        league_of = lambda team: found.select(F.col("team_id").alias(team), F.col("league").alias(f"league of {team}"))
        lowest = met.join(league_of("opponent"), "opponent").groupBy("team_id").agg(F.min("league of opponent").alias("lowest"))
        near = found.join(lowest, "team_id").select("team_id", F.col("league").alias("before"), F.least("league", "lowest").alias("league"))
        step = near.join(league_of("league"), "league").select("team_id", "before", F.least("league", "league of league").alias("league")).checkpoint()
        if step.filter("league < before").isEmpty():
            return found
        found = step.drop("before")


def team_elo_ratings(games: DataFrame) -> DataFrame:
    """Elo ratings after the last game, updated game by game in date order.

    The update is a recurrence over a league's whole schedule in order.  Teams that no
    chain of games connects never touch each other's ratings, so each league is
    rated in a task of its own, which streams through its games and holds one
    rating per team.
    """
    shared_dir(games.sparkSession)
    decided = decided_games(games).checkpoint()
    dealt = decided.join(leagues(decided).withColumnRenamed("team_id", "winner"), "winner").repartition("league")
    ordered = dealt.sortWithinPartitions(F.col("game_date").asc_nulls_last(), "game_id")
    return ordered.select("winner", "loser").mapInPandas(_elo, "team_id bigint, rating double, games bigint")
