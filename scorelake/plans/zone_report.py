"""The zone shooting report and the dashboard comparisons built on it.

The report groups shots by player name, team and court zone.  Shots are
aggregated per player, team and zone *before* the dimension joins, so the
joins and the final grouping handle one row per group instead of one row per
shot; the small dimension sides are broadcast by the planner when their
measured size is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.functions.columns import ratio
from scorelake.plans.basketball_loads import SEASON, SeasonTables, season_tables

REPORT_COLUMNS = [
    "player_name",
    "team_name",
    "shot_zone_basic",
    "games_played",
    "shot_attempts",
    "shots_made",
    "shooting_percentage",
    "points_per_shot",
    "player_photo",
    "team_logo",
]


def zone_shooting_report(t: SeasonTables, min_attempts: int = 20, player_name: str | None = None) -> DataFrame:
    """Attempts, makes and percentage by player name, team and zone.

    Unknown players and teams drop out (inner joins); photos and logos are
    optional (left joins).  Namesakes on one team share a row; the games
    played, point value, photo and logo come from the lowest player id of the
    group.  Groups with at most ``min_attempts`` attempts are left out.
    Rows come sorted by shooting percentage, best first.
    """
    made = F.col("shot_made_flag") == 1
    per_player = t.shots.groupBy("player_id", "team_id", "shot_zone_basic").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(made).alias("made"),
        F.max("points_per_shot").alias("points_per_shot"),
    )
    players = t.players.select("player_id", "player_name", F.col("gp").alias("games_played"))
    if player_name is not None:
        players = players.filter(F.col("player_name") == player_name)
    joined = (
        per_player.join(players, "player_id")
        .join(t.teams.select(F.col("id").alias("team_id"), F.col("full_name").alias("team_name")), "team_id")
        .join(t.photos.select("player_id", F.col("photo_url").alias("player_photo")), "player_id", "left")
        .join(t.logos.select(F.col("id").alias("team_id"), F.col("primary_logo_url").alias("team_logo")), "team_id", "left")
    )
    grouped = (
        joined.groupBy("player_name", "shot_zone_basic", "team_id")
        .agg(
            F.sum("attempts").alias("shot_attempts"),
            F.sum("made").alias("shots_made"),
            F.min_by(
                F.struct("team_name", "games_played", "points_per_shot", "player_photo", "team_logo"),
                F.col("player_id"),
            ).alias("a"),
        )
        .filter(F.col("shot_attempts") > min_attempts)
    )
    return grouped.select(
        "player_name",
        F.col("a.team_name").alias("team_name"),
        "shot_zone_basic",
        F.col("a.games_played").alias("games_played"),
        F.col("shot_attempts").cast("bigint").alias("shot_attempts"),
        F.col("shots_made").cast("bigint").alias("shots_made"),
        ratio("shots_made", "shot_attempts").alias("shooting_percentage"),
        F.col("a.points_per_shot").alias("points_per_shot"),
        F.col("a.player_photo").alias("player_photo"),
        F.col("a.team_logo").alias("team_logo"),
    ).orderBy(
        F.col("shooting_percentage").desc(),
        "player_name",
        "team_name",
        F.col("shot_zone_basic").asc_nulls_first(),
    )


def zone_report_job(spark: SparkSession, data_root: str, season: str = SEASON, min_attempts: int = 20) -> DataFrame:
    """The report over what the season load stores for ``season``."""
    return zone_shooting_report(season_tables(spark, data_root, season), min_attempts)


# -- comparisons -------------------------------------------------------------------
def _zone_sums(report: DataFrame, *group: str) -> DataFrame:
    """Ratios of sums per group and zone (never averages of player ratios)."""
    return (
        report.filter(F.col("shot_zone_basic").isNotNull())
        .groupBy(*group, "shot_zone_basic")
        .agg(
            F.sum("shot_attempts").cast("bigint").alias("attempts"),
            F.sum("shots_made").cast("bigint").alias("made"),
            F.sum(F.col("shots_made") * F.col("points_per_shot")).alias("points"),
        )
        .withColumn("percentage", ratio("made", "attempts"))
        .withColumn("expected_points", ratio("points", "attempts"))
    )


def expected_points_by_zone(report: DataFrame) -> DataFrame:
    """Per team and zone: attempts, makes, percentage and points per attempt."""
    s = _zone_sums(report, "team_name")
    return s.select(
        "team_name",
        "shot_zone_basic",
        F.col("attempts").alias("shot_attempts"),
        F.col("made").alias("shots_made"),
        F.col("percentage").alias("shooting_percentage"),
        "expected_points",
    )


def head_to_head(report: DataFrame, entity: str, a: str, b: str) -> DataFrame:
    """Two teams (``entity='team_name'``) or players side by side per zone."""
    sides = []
    for tag, value in (("a", a), ("b", b)):
        s = _zone_sums(report.filter(F.col(entity) == value), entity)
        sides.append(
            s.select(
                "shot_zone_basic",
                F.col("attempts").alias(f"{tag}_attempts"),
                F.col("made").alias(f"{tag}_made"),
                F.col("percentage").alias(f"{tag}_percentage"),
                F.col("expected_points").alias(f"{tag}_expected_points"),
            )
        )
    return sides[0].join(sides[1], "shot_zone_basic", "full_outer")


def versus_league(report: DataFrame, entity: str, value: str, prefix: str) -> DataFrame:
    """One team or player against the whole report, per zone.

    The league side has one row per zone (at most the number of court zones),
    so it joins cheaply; diffs are entity minus league.
    """
    league = _zone_sums(report.withColumn("__all", F.lit(1)), "__all").select(
        "shot_zone_basic",
        F.col("attempts").alias("league_attempts"),
        F.col("percentage").alias("league_percentage"),
        F.col("expected_points").alias("league_expected_points"),
    )
    side = _zone_sums(report.filter(F.col(entity) == value).withColumn("__all", F.lit(1)), "__all").select(
        "shot_zone_basic",
        F.col("attempts").alias(f"{prefix}_attempts"),
        F.col("percentage").alias(f"{prefix}_percentage"),
        F.col("expected_points").alias(f"{prefix}_expected_points"),
    )
    return league.join(side, "shot_zone_basic", "left").select(
        "shot_zone_basic",
        f"{prefix}_attempts",
        f"{prefix}_percentage",
        f"{prefix}_expected_points",
        "league_attempts",
        "league_percentage",
        "league_expected_points",
        (F.col(f"{prefix}_percentage") - F.col("league_percentage")).alias("percentage_diff"),
        (F.col(f"{prefix}_expected_points") - F.col("league_expected_points")).alias("expected_points_diff"),
    )


# -- sinks ----------------------------------------------------------------------------
def materialize_report(report: DataFrame, path: str) -> DataFrame:
    """Write the report as a new Parquet table; fail if ``path`` exists."""
    report.write.mode("errorifexists").parquet(path)
    return report.sparkSession.read.parquet(path)


def catalog_report(report: DataFrame, table: str) -> DataFrame:
    """Store the report as a new catalog table, to be queried by name; fail if ``table`` exists."""
    report.write.mode("errorifexists").format("parquet").saveAsTable(table)
    return report.sparkSession.table(table)


def export_report_csv(report: DataFrame, path: str) -> DataFrame:
    """Write the report as a headed, UTF-8, comma-separated CSV folder and read it back
    with the report's column types (NULL is an empty field, inner quotes are doubled)."""
    (
        report.write.mode("errorifexists")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("nullValue", "")
        .option("escape", '"')
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return (
        report.sparkSession.read.schema(report.schema)
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("nullValue", "")
        .option("escape", '"')
        .csv(path)
    )
