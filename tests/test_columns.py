"""Column functions: point values, addresses, coordinate reshaping, names."""

from pyspark.sql import functions as F

from scorelake.functions.columns import (
    end_location_to_struct,
    location_raw,
    location_to_struct,
    logo_url,
    match_id_from_path,
    normalize_column_names,
    normalized_name,
    photo_url,
    points_per_shot,
)


def test_points_per_shot(spark):
    df = spark.createDataFrame([("Left Corner 3",), ("Mid-Range",), ("Backcourt",), (None,)], "z string")
    assert [r[0] for r in df.select(points_per_shot("z")).collect()] == [3, 2, 2, None]


def test_urls(spark):
    df = spark.createDataFrame([(7,), (None,)], "id long")
    out = df.select(photo_url("id", "P/"), logo_url("id", "alt", "L/")).collect()
    assert tuple(out[0]) == ("P/7.png", "L/7/alt/L/logo.svg")
    assert tuple(out[1]) == (None, None)


def test_location_reshape(spark):
    df = spark.createDataFrame([([1.0, 2.0],), ([1.0, 2.0, 3.0],), (None,)], "a array<double>")
    rows = df.select(location_to_struct("a").alias("s"), location_raw("a").alias("r")).collect()
    assert (rows[0].s.x, rows[0].s.y, rows[0].r) == (1.0, 2.0, None)
    assert (rows[1].s, rows[1].r) == (None, [1.0, 2.0, 3.0])
    assert (rows[2].s, rows[2].r) == (None, None)


def test_end_location_reshape(spark):
    df = spark.createDataFrame([([1.0, 2.0, 3.0],), ([1.0, 2.0],), ([1.0],)], "a array<double>")
    rows = [r[0] for r in df.select(end_location_to_struct(F.col("a"))).collect()]
    assert tuple(rows[0]) == (1.0, 2.0, 3.0)
    assert tuple(rows[1]) == (1.0, 2.0, None)
    assert rows[2] is None


def test_match_id_from_path(spark):
    df = spark.createDataFrame([("events/123.json",), ("x/events/9.json",), ("matches/43/106.json",)], "p string")
    assert [r[0] for r in df.select(match_id_from_path("p")).collect()] == [123, 9, None]


def test_normalize_column_names(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`Home Team` long, PLAYER_ID long, `a-b` long")
    assert normalize_column_names(df).columns == ["home_team", "player_id", "a-b"]


def test_normalized_name_keeps_accents(spark):
    # made-up names for the test
    df = spark.createDataFrame([("  Théo   Dupré ",), ("THÉO DUPRÉ",), ("Theo Dupre",)], "n string")
    keys = [r[0] for r in df.select(normalized_name("n")).collect()]
    assert keys[0] == keys[1] == "théo dupré"
    assert keys[2] == "theo dupre"
