"""Shot-chart analyses over the current version of every shot.

Landed shot rows repeat (verbatim re-deliveries) and get corrected (a later
``fetched_at`` for the same game event).  ``current_shots`` keeps one row per
game event, the latest; every analysis here starts from it unless it says
otherwise.  Aggregations use Spark's partial (map-side) aggregation, so a
player who takes a tenth of all shots adds one partial row per task, not a
hot task.  Windows run over already-aggregated rows (one per player and game,
or per team and season), never over raw shots of a hot key.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorelake.functions.columns import normalized_name, points_per_shot, ratio
from scorelake.operators.tables import LoadResult, TableStore
from scorelake.operators.versions import latest_per_key

SHOT_EVENT_KEY = ["game_id", "game_event_id"]


def _made() -> F.Column:
    return F.col("shot_made_flag") == 1


def _three() -> F.Column:
    return F.col("shot_type") == "3PT Field Goal"


def current_shots(shot_chart: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per (game_id, game_event_id): the latest landed version."""
    return latest_per_key(shot_chart, SHOT_EVENT_KEY, "fetched_at", tasks)


def _counts() -> list:
    return [F.count(F.lit(1)).alias("attempts"), F.count_if(_made()).alias("made")]


def player_season_shooting(shots: DataFrame) -> DataFrame:
    """Season line per player: attempts, makes, threes, FG%, eFG% and points."""
    g = shots.groupBy("player_id", "season").agg(
        *_counts(),
        F.count_if(_three()).alias("three_attempts"),
        F.count_if(_three() & _made()).alias("three_made"),
    )
    return g.select(
        "player_id",
        "season",
        "attempts",
        "made",
        "three_attempts",
        "three_made",
        ratio("made", "attempts").alias("fg_pct"),
        ratio(F.col("made") + 0.5 * F.col("three_made"), "attempts").alias("efg_pct"),
        (2 * (F.col("made") - F.col("three_made")) + 3 * F.col("three_made")).alias("points"),
    )


def team_zone_shooting(shots: DataFrame) -> DataFrame:
    """Per team, season and zone, with the zone's share of the team's attempts."""
    g = shots.groupBy("team_id", "season", "shot_zone_basic").agg(*_counts())
    team_total = F.sum("attempts").over(Window.partitionBy("team_id", "season"))
    return g.select(
        "team_id",
        "season",
        "shot_zone_basic",
        "attempts",
        "made",
        ratio("made", "attempts").alias("pct"),
        ratio("attempts", team_total).alias("attempt_share"),
    )


def distance_band(distance: F.Column | None = None) -> F.Column:
    """Shot-distance bands in feet: 0-3, 4-9, 10-15, 16-22, 23+."""
    distance = F.col("shot_distance") if distance is None else distance
    return (
        F.when(distance <= 3, "0-3")
        .when(distance <= 9, "4-9")
        .when(distance <= 15, "10-15")
        .when(distance <= 22, "16-22")
        .when(distance >= 23, "23+")
    )


def shot_distance_profile(shots: DataFrame) -> DataFrame:
    g = shots.withColumn("band", distance_band()).groupBy("player_id", "band").agg(*_counts())
    return g.select("player_id", "band", "attempts", "made", ratio("made", "attempts").alias("pct"))


def court_grid_heatmap(shots: DataFrame, cell: int = 20) -> DataFrame:
    """Attempts and makes per ``cell``-sized court square (tenths of feet)."""
    g = shots.groupBy(
        "season",
        F.floor(F.col("loc_x") / cell).cast("bigint").alias("cell_x"),
        F.floor(F.col("loc_y") / cell).cast("bigint").alias("cell_y"),
    ).agg(*_counts())
    return g.select("season", "cell_x", "cell_y", "attempts", "made", ratio("made", "attempts").alias("pct"))


def clutch_shooting(shots: DataFrame, last_minutes: int = 5, from_period: int = 4) -> DataFrame:
    """Shooting in the closing minutes of the fourth period and overtime."""
    clutch = (F.col("period") >= from_period) & (F.col("minutes_remaining") < last_minutes)
    g = shots.groupBy("player_id", "season").agg(
        F.count_if(clutch).alias("clutch_attempts"),
        F.count_if(clutch & _made()).alias("clutch_made"),
        F.count_if(~clutch).alias("other_attempts"),
        F.count_if(~clutch & _made()).alias("other_made"),
    )
    return g.filter(F.col("clutch_attempts") > 0).select(
        "player_id",
        "season",
        "clutch_attempts",
        "clutch_made",
        ratio("clutch_made", "clutch_attempts").alias("clutch_pct"),
        "other_attempts",
        "other_made",
        ratio("other_made", "other_attempts").alias("other_pct"),
    )


def shooting_by_period(shots: DataFrame) -> DataFrame:
    g = shots.groupBy("team_id", "season", "period").agg(
        *_counts(), F.countDistinct("game_id").alias("games")
    )
    return g.select("team_id", "season", "period", "attempts", "made", ratio("made", "attempts").alias("pct"), "games")


def player_rolling_form(shots: DataFrame, games: int = 5) -> DataFrame:
    """Per player and game, that game and the player's last ``games`` games."""
    g = shots.groupBy("player_id", "game_id").agg(F.min("game_date").alias("game_date"), *_counts())
    w = Window.partitionBy("player_id").orderBy("game_date", "game_id").rowsBetween(-(games - 1), 0)
    return g.select(
        "player_id",
        "game_id",
        "game_date",
        "attempts",
        "made",
        F.sum("attempts").over(w).alias("rolling_attempts"),
        F.sum("made").over(w).alias("rolling_made"),
    ).withColumn("rolling_pct", ratio("rolling_made", "rolling_attempts"))


def top_zone_shooters(shots: DataFrame, season: str = "2023-24", min_attempts: int = 50, k: int = 5) -> DataFrame:
    """The ``k`` most accurate qualified players per zone in a season."""
    g = (
        shots.filter((F.col("season") == season) & F.col("shot_zone_basic").isNotNull())
        .groupBy("shot_zone_basic", "player_id")
        .agg(*_counts())
        .filter(F.col("attempts") >= min_attempts)
        .withColumn("pct", ratio("made", "attempts"))
    )
    w = Window.partitionBy("shot_zone_basic").orderBy(
        F.col("pct").desc(), F.col("attempts").desc(), F.col("player_id").asc()
    )
    return (
        g.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("shot_zone_basic", "rank", "player_id", "attempts", "made", "pct")
    )


def player_make_streaks(shots: DataFrame) -> DataFrame:
    """Longest run of consecutive makes per player and game.

    Shots are ordered by event id within the game; a miss or a NULL flag ends
    a run.  Each make is labelled with the number of non-makes before it, so
    a run is the set of makes sharing a label.
    """
    w = Window.partitionBy("player_id", "game_id").orderBy("game_event_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    labelled = shots.select(
        "player_id",
        "game_id",
        _made().alias("is_made"),
        F.sum(F.when(_made(), 0).otherwise(1)).over(w).alias("misses_before"),
    )
    runs = labelled.groupBy("player_id", "game_id", "misses_before").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("is_made").alias("run")
    )
    return runs.groupBy("player_id", "game_id").agg(
        F.sum("n").cast("bigint").alias("attempts"),
        F.sum("run").cast("bigint").alias("made"),
        F.max("run").cast("bigint").alias("longest_streak"),
    )


def player_team_stints(shots: DataFrame) -> DataFrame:
    """Per player, season and team: games, attempts and the span of dates."""
    g = shots.groupBy("player_id", "season", "team_id").agg(
        F.countDistinct("game_id").alias("games"),
        F.count(F.lit(1)).alias("attempts"),
        F.min("game_date").alias("first_game_date"),
        F.max("game_date").alias("last_game_date"),
    )
    return g.withColumn(
        "teams_in_season", F.count(F.lit(1)).over(Window.partitionBy("player_id", "season"))
    )


def late_arriving_shots(shot_chart: DataFrame, days: int = 3) -> DataFrame:
    """Shot versions that landed more than ``days`` whole days after game day."""
    day_us = 86_400_000_000
    game_start_us = F.unix_date(F.to_date("game_date", "yyyyMMdd")).cast("bigint") * day_us
    late = F.floor((F.unix_micros("fetched_at") - game_start_us) / day_us).cast("bigint")
    return (
        shot_chart.select("game_id", "game_event_id", "fetched_at", "season", late.alias("days_late"))
        .filter(F.col("days_late") > days)
        .dropDuplicates(["game_id", "game_event_id", "fetched_at"])
    )


def approx_distinct_shooters_by_zone(shot_chart: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct shooters per season and zone.

    ``rsd`` 0.01 keeps the estimate well inside 5% of the exact count.
    """
    return (
        shot_chart.filter(F.col("shot_zone_basic").isNotNull())
        .groupBy("season", "shot_zone_basic")
        .agg(F.approx_count_distinct("player_id", rsd).cast("bigint").alias("shooters"))
    )


def shot_distance_quantiles(shots: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of shot distance per season and zone."""
    return (
        shots.filter(F.col("shot_zone_basic").isNotNull())
        .groupBy("season", "shot_zone_basic")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("shot_distance", 0.5, accuracy).cast("bigint").alias("p50"),
            F.percentile_approx("shot_distance", 0.9, accuracy).cast("bigint").alias("p90"),
        )
    )


def _player_names(shot_chart: DataFrame, bio: DataFrame) -> DataFrame:
    """Distinct (player_id, raw name, name key) pairs from both feeds.

    Names are de-duplicated before the name key is computed, so the Python
    step sees each spelling once per player rather than once per shot.
    """
    pairs = (
        shot_chart.select("player_id", "player_name")
        .union(bio.select("player_id", "player_name"))
        .distinct()
    )
    return pairs.withColumn("name_key", normalized_name("player_name"))


def player_name_conflicts(shot_chart: DataFrame, bio: DataFrame) -> DataFrame:
    return (
        _player_names(shot_chart, bio)
        .groupBy("player_id")
        .agg(
            F.countDistinct("player_name").alias("raw_names"),
            F.countDistinct("name_key").alias("normalized_names"),
        )
        .filter(F.col("raw_names") > 1)
    )


def namesake_players(shot_chart: DataFrame, bio: DataFrame) -> DataFrame:
    return (
        _player_names(shot_chart, bio)
        .groupBy("name_key")
        .agg(
            F.countDistinct("player_id").alias("player_ids"),
            F.min("player_id").alias("min_player_id"),
            F.max("player_id").alias("max_player_id"),
        )
        .filter(F.col("player_ids") > 1)
    )


def write_partitioned_shots(shots: DataFrame, path: str) -> DataFrame:
    """Write shots with a folder per season and, inside it, per team; read them back.

    A further run replaces the content of ``path``, so ``shots`` must not be read from there.
    The rebalance hint lets adaptive execution split a hot team's partition over
    several tasks and merge small ones, instead of one task per partition value.
    """
    writer = shots.hint("rebalance", "season", "team_id").write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy("season", "team_id").parquet(path)
    return shots.sparkSession.read.schema(shots.schema).parquet(path)


def team_zone_trend_by_month(shots: DataFrame) -> DataFrame:
    """Per team, month and zone: attempts, accuracy, share of attempts and its change.

    The change is against the team's previous month with attempts in the season,
    where a zone without attempts has a share of 0.
    """
    month = F.concat_ws("-", F.substring("game_date", 1, 4), F.substring("game_date", 5, 2)).alias("month")
    team = ["team_id", "season"]
    zones = shots.groupBy(*team, month, "shot_zone_basic").agg(*_counts())
    share = F.col("attempts") / F.sum("attempts").over(Window.partitionBy(*team, "month"))
    zones = zones.withColumn("attempt_share", share).withColumn("month_no", F.dense_rank().over(Window.partitionBy(*team).orderBy("month")))
    months = Window.partitionBy(*team, "shot_zone_basic").orderBy("month_no")
    before = F.when(F.lag("month_no").over(months) == F.col("month_no") - 1, F.lag("attempt_share").over(months)).otherwise(0.0)
    return zones.select(
        *team, "month", "shot_zone_basic", "attempts", "made", ratio("made", "attempts").alias("pct"), "attempt_share",
        F.when(F.col("month_no") > 1, F.col("attempt_share") - before).alias("share_change"),
    )


def shot_selection_vs_making(shots: DataFrame) -> DataFrame:
    """Each team's points per attempt against the league's, split into where it shoots and how well.

    Selection is what the team's zones would yield at league accuracy, less the
    league's yield; making is the rest.  Windows run over one row per team and zone.
    """
    scored = F.when(_made(), points_per_shot("shot_zone_basic")).otherwise(0)
    zones = shots.filter("shot_zone_basic IS NOT NULL").groupBy("season", "team_id", "shot_zone_basic").agg(
        F.count("*").alias("attempts"), F.sum(scored).alias("points")
    )
    league_zone, league = Window.partitionBy("season", "shot_zone_basic"), Window.partitionBy("season")
    per_attempt = lambda over: F.sum("points").over(over) / F.sum("attempts").over(over)
    teams = (
        zones.withColumns({"zone_yield": per_attempt(league_zone), "league_points_per_attempt": per_attempt(league)})
        .groupBy("season", "team_id", "league_points_per_attempt")
        .agg(F.sum("attempts").alias("attempts"), F.sum("points").alias("points"), F.sum(F.col("attempts") * F.col("zone_yield")).alias("expected"))
    )
    own, expected = F.col("points") / F.col("attempts"), F.col("expected") / F.col("attempts")
    return teams.select(
        "season", "team_id", "attempts", own.alias("points_per_attempt"), "league_points_per_attempt",
        (expected - F.col("league_points_per_attempt")).alias("selection_effect"), (own - expected).alias("making_effect"),
    )


def shots_with_reasons(shots: DataFrame, teams: DataFrame, bio: DataFrame) -> DataFrame:
    """Shots with ``reasons``, in alphabetical order, why a report would lose or misread them.

    The players of each season and the teams are few next to the shots and are sent to
    them: dealt by player, all shots of a frequent id would land in one task.
    """
    players = bio.select("player_id", "season").distinct().withColumn("known_player", F.lit(True))
    known_teams = teams.select(F.col("id").alias("team_id")).distinct().withColumn("known_team", F.lit(True))
    reasons = F.array_compact(F.array(
        F.when(F.col("shot_made_flag").isNull(), "missing_result"),
        F.when(F.col("shot_zone_basic").isNull(), "missing_zone"),
        F.when(F.col("known_player").isNull(), "unknown_player"),
        F.when(F.col("known_team").isNull(), "unknown_team"),
    ))
    return (
        shots.join(F.broadcast(players), ["player_id", "season"], "left").join(F.broadcast(known_teams), "team_id", "left")
        .select(*[F.col(c) for c in shots.columns], reasons.alias("reasons"))
    )


def load_validated_shots(store: TableStore, shots: DataFrame, teams: DataFrame, bio: DataFrame) -> list[LoadResult]:
    """Store current shots in ``shots``, and those with a reason against them in ``quarantine``.

    Both tables are replaced as a whole, so a corrected shot leaves no trace of
    its old version and a second run changes nothing.
    """
    checked = shots_with_reasons(shots, teams, bio).persist()
    good = checked.filter(F.size("reasons") == 0).drop("reasons")
    bad = checked.filter(F.size("reasons") > 0).select("game_id", "game_event_id", "season", "reasons")
    n_shots, results = checked.count(), []
    for name, rows in (("shots", good), ("quarantine", bad)):
        spec = store.spec(name) or store.create(name, rows.schema)
        store.replace_data(spec, rows)
        results.append(LoadResult(name, n_shots, store.read(name).count()))
    checked.unpersist()
    return results
