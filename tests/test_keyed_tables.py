"""Large keyed tables: what a load stores, and what it leaves as written.  All rows are made up."""

import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from scorelake.operators.keyed_tables import GROUP, KeyedTable
from scorelake.operators.tables import TableStore

SCHEMA = "team int, shot long, at long, zone string"


@pytest.fixture
def table(spark, store_root):
    name = f"shots_{uuid.uuid4().hex[:8]}"
    keyed = KeyedTable(spark, name, ("team", "shot"), "team")
    rows = spark.createDataFrame([(t, s, 1, f"{t}-{s}") for t in range(6) for s in range(40)], SCHEMA)
    keyed.create(rows, buckets=4, path=f"{store_root}/{name}").load(rows, ["at"])
    yield keyed
    spark.sql(f"DROP TABLE {name}")


def files(table):
    found = table.spark.table(table.name).select("_metadata.file_path", GROUP).distinct().collect()
    return {(r[GROUP], Path(r.file_path).name) for r in found}


def test_a_load_inserts_only_unstored_keys_and_rewrites_nothing(spark, table):
    before = files(table)
    batch = spark.createDataFrame([(2, 5, 3, "late"), (2, 77, 3, "second"), (2, 77, 2, "first"), (None, 1, 2, "loose"), (None, 1, 2, "loose")], SCHEMA)
    result = table.load(batch, ["at"])
    assert (result.rows_attempted, result.rows_affected) == (5, 3) and before < files(table)
    assert {tuple(r) for r in table.read().filter("shot = 77 OR team IS NULL OR at = 3").collect()} == {(2, 77, 2, "first"), (None, 1, 2, "loose")}
    assert table.load(batch.filter("team = 2"), ["at"]).rows_affected == 0


def test_a_new_column_rewrites_only_the_groups_of_its_batch(spark, table, store_root):
    before = files(table)
    old = spark.createDataFrame(table.read().collect(), table.read().schema)
    batch = spark.createDataFrame([(3, 7, 9, "x", 2), (3, 7, 8, "x", 1), (3, 90, 8, "new", 1), (3, 90, 9, "newer", None)], f"{SCHEMA}, points int")
    result = table.load(batch, ["at"])
    assert (result.rows_attempted, result.rows_affected, result.new_columns) == (4, 4, ("points",))
    kept = {f for f in before if f[0] != 3}
    assert kept == {f for f in files(table) if f[0] != 3} and not files(table) & (before - kept)

    plain = TableStore(spark, store_root)
    plain.load("shots", old, ["team", "shot"], order=["at"])
    plain.load("shots", batch, order=["at"])
    assert sorted(map(tuple, table.read().collect()), key=str) == sorted(map(tuple, plain.read("shots").collect()), key=str)
    assert table.read().filter("points IS NOT NULL").count() == 1

    later = spark.createDataFrame([(4, 1, 9, "x", 3)], f"{SCHEMA}, points int")
    assert table.load(later, ["at"]).rows_affected == 0 and table.read().filter("points = 3").count() == 0


def test_stored_rows_are_pruned_and_not_shuffled(spark, table, capsys):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        batch = spark.createDataFrame([(2, i, i, "x") for i in range(1000)], SCHEMA)
        table.new_rows(batch, ["at"], [2]).explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    plan = capsys.readouterr().out
    tree = plan[: plan.index("\n\n")].splitlines()
    scan = next(i for i, line in enumerate(tree) if "Scan parquet" in line)
    step, depth = "", 1000
    for line in reversed(tree[: scan + 1]):  # from the scan up to the first join
        if len(line) - len(line.lstrip(" :+-")) < depth and "Join" not in step:
            step, depth = line, len(line) - len(line.lstrip(" :+-"))
            assert "Exchange" not in step
    assert "Bucketed: true" in plan and "PartitionFilters: [isnotnull(key_group" in plan


def test_tasks_of_a_write_are_sized_by_its_rows(spark, table, capsys):
    rows = spark.range(20000).selectExpr("int(id % 6) AS team", "id AS shot", "id AS at", "sha2(string(id), 512) AS zone")
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "64k")
    try:
        tasks = {r.task for r in table._aligned(rows).select("zone", F.spark_partition_id().alias("task")).collect()}
    finally:
        spark.conf.set(size, before)
    assert len(tasks) > 4  # the table has four buckets
