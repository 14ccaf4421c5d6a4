"""Football play leading to shots: pressure, chains of passes and carries, expected threat."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorelake.functions.columns import ratio
from scorelake.sources.documents import distinct_events

PITCH_LENGTH, PITCH_WIDTH = 120.0, 80.0
#: Cells of the threat grid along the pitch and across it.
GRID = (16, 12)


def _is_goal() -> Column:
    return F.coalesce(F.col("shot.outcome.name") == "Goal", F.lit(False))


def pressure_effect_on_shots(events: DataFrame) -> DataFrame:
    """Per team: shots, conversion and mean expected goals with and without pressure."""
    shots = distinct_events(events).filter(F.col("type.name") == "Shot")
    pressed = F.coalesce(F.col("under_pressure"), F.lit(False))
    sides = {"pressured": pressed, "free": ~pressed}
    counts = []
    for name, side in sides.items():
        counts += [
            F.count_if(side).alias(f"{name}_shots"), F.count_if(side & _is_goal()).alias(f"{name}_goals"),
            F.avg(F.when(side, F.col("shot.xg"))).alias(f"{name}_mean_xg"),
        ]
    columns = []
    for name in sides:
        columns += [f"{name}_shots", f"{name}_goals", ratio(f"{name}_goals", f"{name}_shots").alias(f"{name}_conversion"), f"{name}_mean_xg"]
    per_team = shots.groupBy(F.col("team.id").alias("team_id")).agg(*counts)
    return per_team.select("team_id", *columns)


def shot_sequences(events: DataFrame) -> DataFrame:
    """Per shot: the passes and carries of its possession since the shot before.

    Groups are single possessions of one team, so none grows with the data.
    """
    play = distinct_events(events).filter(F.col("type.name").isin("Shot", "Pass", "Carry")).select(
        "match_id", "possession", F.col("team.id").alias("team_id"), "index", "id",
        (F.col("type.name") == "Shot").alias("is_shot"), F.col("shot.xg").alias("xg"), _is_goal().alias("is_goal"),
    )
    possession = ["match_id", "possession", "team_id"]
    earlier = Window.partitionBy(*possession).orderBy("index", "id").rowsBetween(Window.unboundedPreceding, -1)
    numbered = play.withColumn("chain_no", F.coalesce(F.sum(F.col("is_shot").cast("int")).over(earlier), F.lit(0)))
    shot = F.max(F.when(F.col("is_shot"), F.struct("id", "xg", "is_goal"))).alias("shot")
    moves = F.array_sort(F.collect_list(F.when(~F.col("is_shot"), F.struct("index", "id")))).alias("moves")
    return (
        numbered.groupBy(*possession, "chain_no").agg(shot, moves).filter("shot IS NOT NULL")
        .select(
            F.col("shot.id").alias("shot_id"), *possession, F.col("moves.id").alias("chain"),
            F.size("moves").cast("bigint").alias("chain_length"), "shot.xg", "shot.is_goal",
        )
    )


def _cell(place: Column) -> Column:
    """Number of the grid cell that holds a place; null for a place off the pitch."""
    x, y = F.get(place, F.lit(0)), F.get(place, F.lit(1))
    column = F.least(F.floor(x * GRID[0] / PITCH_LENGTH), F.lit(GRID[0] - 1))
    row = F.least(F.floor(y * GRID[1] / PITCH_WIDTH), F.lit(GRID[1] - 1))
    inside = (F.size(place) == 2) & x.between(0, PITCH_LENGTH) & y.between(0, PITCH_WIDTH)
    return F.when(inside, column * GRID[1] + row).cast("int")


def solve_threat(actions: np.ndarray, goals: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The least non-negative ``v`` with ``v = (goals + moves @ v) / actions``.

    ``moves[a, b]`` counts successful moves from cell a to cell b.  Cells from
    which no goal can be reached are worth 0; for the others the equations have
    one solution.  Raises if it does not satisfy them.
    """
    scoring = goals > 0
    while True:
        wider = scoring | (moves[:, scoring].sum(axis=1) > 0)
        if (wider == scoring).all():
            break
        scoring = wider
    at = np.flatnonzero(scoring)
    value = np.zeros(len(actions))
    value[at] = np.linalg.solve(np.diag(actions[at]) - moves[np.ix_(at, at)], goals[at])
    if not np.allclose(actions * value, goals + moves @ value, atol=1e-8):
        raise ArithmeticError("the values of the threat grid did not settle")
    return value


def player_expected_threat(events: DataFrame, grid_path: str) -> DataFrame:
    """Per player: successful passes and carries, and how much they raised the chance of a goal.

    The driver sees one count per pair of grid cells, whatever the number of
    events.  The grid is written to ``grid_path`` (``cell, value``).
    """
    spark = events.sparkSession
    end = F.when(F.col("type.name") == "Pass", F.col("pass.end_location")).when(F.col("type.name") == "Carry", F.col("carry.end_location"))
    is_shot = F.col("type.name") == "Shot"
    actions = (
        distinct_events(events)
        .select(
            F.col("player.id").alias("player_id"), _cell(F.col("location")).alias("start"), _cell(end).alias("end"),
            is_shot.alias("is_shot"), (is_shot & _is_goal()).alias("is_goal"), F.col("pass.outcome").isNotNull().alias("failed"),
        )
        .filter("start IS NOT NULL AND (is_shot OR end IS NOT NULL)")
        .groupBy("player_id", "start", "end", "is_goal", "failed").agg(F.count("*").alias("n"))
        .checkpoint()
    )
    size = GRID[0] * GRID[1]
    total, goals, moves = np.zeros(size), np.zeros(size), np.zeros((size, size))
    for start, stop, is_goal, failed, n in actions.groupBy("start", "end", "is_goal", "failed").agg(F.sum("n")).collect():
        total[start] += n
        if stop is None:
            goals[start] += n * is_goal
        elif not failed:
            moves[start, stop] += n
    value = solve_threat(total, goals, moves)
    spark.createDataFrame(list(enumerate(value.tolist())), "cell int, value double").write.parquet(grid_path)
    grid = F.broadcast(spark.read.parquet(grid_path))  # one row per cell
    return (
        actions.filter("end IS NOT NULL AND NOT failed AND player_id IS NOT NULL")
        .join(grid.toDF("start", "start_value"), "start").join(grid.toDF("end", "end_value"), "end")
        .groupBy("player_id")
        .agg(F.sum("n").alias("moves"), F.round(F.sum(F.col("n") * (F.col("end_value") - F.col("start_value"))), 6).alias("threat_added"))
    )
