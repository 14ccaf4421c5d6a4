"""Expected threat against a hand-solved grid, and the file checks of events."""

import datetime as dt

import numpy as np
import pytest

from scorelake.config import new_run_dir
from scorelake.plans import football
from scorelake.plans.possessions import player_expected_threat, shot_sequences, solve_threat

SCHEMA = (
    "id string, `index` long, possession long, type struct<name:string>, team struct<id:long>, player struct<id:long>, location array<double>, "
    "shot struct<xg:double,outcome:struct<name:string>>, pass struct<end_location:array<double>,outcome:struct<name:string>>, "
    "carry struct<end_location:array<double>>, file_path string, fetched_at timestamp"
)
BACK, FRONT = [10.0, 40.0], [110.0, 40.0]


def events(spark, rows):
    """Events of one possession, as ``(id, type, player, place, end, outcome)``."""
    data = []
    for n, (id_, kind, player, place, end, outcome) in enumerate(rows):
        said = (outcome,) if outcome else None
        data.append((
            id_, n, 1, (kind,), (5,), (player,), place, (0.1, said) if kind == "Shot" else None, (end, said) if kind == "Pass" else None,
            (end,) if kind == "Carry" else None, "events/1.json", dt.datetime(2024, 1, 1),
        ))
    return spark.createDataFrame(data, SCHEMA)


def test_threat_of_a_hand_solved_grid(spark):
    # From the front: one goal in two shots, so 1/2. From the back: one pass of two arrives, so 1/4.
    played = events(spark, [
        ("a", "Pass", 1, BACK, FRONT, None), ("b", "Pass", 1, BACK, FRONT, "Incomplete"), ("c", "Shot", 2, FRONT, None, "Goal"),
        ("d", "Shot", 2, FRONT, None, "Saved"), ("e", "Carry", 3, [130.0, 1.0], FRONT, None), ("f", "Pass", 4, BACK, [1.0], None),
    ])
    path = f"{new_run_dir(spark, 'test')}/grid"
    assert [tuple(r) for r in player_expected_threat(played, path).collect()] == [(1, 1, 0.25)]
    grid = spark.read.parquet(path)
    assert grid.count() == 192 and sorted(r.value for r in grid.filter("value > 0").collect()) == pytest.approx([0.25, 0.5])


def test_cells_that_only_pass_among_themselves_are_worth_nothing():
    moves = np.array([[0.0, 3, 0], [2, 0, 0], [1, 0, 1]])
    assert solve_threat(np.array([3.0, 2, 4]), np.array([0.0, 0, 1]), moves) == pytest.approx([0, 0, 1 / 3])


def test_a_second_shot_starts_a_new_chain(spark):
    played = events(spark, [("a", "Pass", 1, BACK, FRONT, None), ("b", "Shot", 1, FRONT, None, "Saved"), ("c", "Shot", 1, FRONT, None, "Goal"), ("d", "Pass", 1, BACK, FRONT, None)])
    got = {r.shot_id: (r.chain, r.chain_length, r.is_goal) for r in shot_sequences(played).collect()}
    assert got == {"b": (["a"], 1, False), "c": ([], 0, True)}


def test_gaps_and_repeats_in_an_event_file(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [("a", 1, "events/1.json", t), ("a", 1, "events/1.json", t), ("b", 3, "events/1.json", t), ("b", 1, "events/2.json", t)]
    frame = spark.createDataFrame(rows, "id string, `index` long, file_path string, fetched_at timestamp")
    got = {r.match_id: (r.rows, r.distinct_ids, r.repeated_rows, r.shared_ids, r.complete) for r in football.event_file_integrity(frame).collect()}
    assert got == {1: (3, 2, 1, 1, False), 2: (1, 1, 0, 1, True)}
