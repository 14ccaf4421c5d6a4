"""Checks: key duplicates, orphans, cascading deletes, pitch bounds."""

import pytest

from scorelake.operators.quality import DeleteRefused, cascade_delete, key_duplicates, location_violations, orphans
from scorelake.operators.tables import ForeignKey, TableStore


def test_location_violations_per_axis(spark):
    events = spark.createDataFrame(
        [("a", 1, [0.0, 0.0]), ("b", 1, [120.0, 80.0]), ("c", 1, [120.1, 40.0]), ("d", 1, [-1.0, 81.0]),
         ("e", 1, [200.0, 200.0, 1.0]), ("d", 1, [-1.0, 81.0])],
        "id string, match_id long, location array<double>",
    )
    got = sorted(tuple(r) for r in location_violations(events).collect())
    assert got == [("c", 1, "x", 120.1), ("d", 1, "x", -1.0), ("d", 1, "y", 81.0)]


def test_key_duplicates_names_missing_column(spark):
    df = spark.createDataFrame([(1, 2)], "a long, b long")
    with pytest.raises(ValueError, match="zz"):
        key_duplicates(df, ["a", "zz"])


def test_key_duplicates_counts_repeats_and_null_keys(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, 3), (2, 3), (2, 3), (4, 5)], "a long, b long")
    got = sorted(tuple(r) for r in key_duplicates(df, ["A", "b"]).collect())
    assert got == [(1, None, 2), (2, 3, 3)]


def test_orphans_ignore_null_children(spark):
    child = spark.createDataFrame([(1,), (9,), (9,), (None,)], "p long")
    parent = spark.createDataFrame([(1,)], "id long")
    got = [tuple(r) for r in orphans(child, "p", parent, "id", "c", "pt").collect()]
    assert got == [("c", "p", "pt", "id", 9, 2)]


def _family(spark, store, on_delete):
    store.load("players", spark.createDataFrame([(1, 5), (2, 50), (3, 3)], "player_id long, gp long"), ["player_id"])
    photos = spark.createDataFrame([(1, "u1"), (2, "u2")], "player_id long, photo_url string")
    store.load("photos", photos, ["player_id"], [ForeignKey("player_id", "players", "player_id", on_delete)])


def test_cascade_delete_removes_children(spark, store_root):
    store = TableStore(spark, store_root)
    _family(spark, store, "CASCADE")
    doomed = store.read("players").filter("gp < 10").select("player_id")
    assert cascade_delete(store, "players", doomed, ["photos"]) == 2
    assert sorted(r[0] for r in store.read("players").collect()) == [2]
    assert [tuple(r) for r in store.read("photos").collect()] == [(2, "u2")]


def test_no_action_refuses_and_changes_nothing(spark, store_root):
    store = TableStore(spark, store_root)
    _family(spark, store, "NO ACTION")
    doomed = store.read("players").filter("gp < 10").select("player_id")
    with pytest.raises(DeleteRefused):
        cascade_delete(store, "players", doomed, ["photos"])
    assert store.read("players").count() == 3
    assert store.read("photos").count() == 2
