"""Keyed loads: insert-ignore, new-column backfill, keyless append, key checks."""

import pytest
from pyspark.sql import functions as F

from scorelake.operators.documents import append_documents
from scorelake.operators.tables import TableStore
from scorelake.operators import versions
from scorelake.operators.versions import latest_per_key


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_insert_ignore_stored_row_and_first_batch_row_win(spark, store_root):
    store = TableStore(spark, store_root)
    stored = spark.createDataFrame([(1, "a", 0)], "k long, v string, seq long")
    store.load("t", stored, ["k"], order=["seq"])
    batch = spark.createDataFrame([(1, "b", 1), (2, "c", 2), (2, "d", 3)], "k long, v string, seq long")
    res = store.load("t", batch, ["k"], order=["seq"])
    assert rows(store.read("t"), "k", "v") == [(1, "a"), (2, "c")]
    assert (res.rows_attempted, res.rows_affected) == (3, 1)
    again = store.load("t", batch, ["k"], order=["seq"])
    assert again.rows_affected == 0
    assert rows(store.read("t"), "k", "v") == [(1, "a"), (2, "c")]


def test_null_key_parts_never_merge(spark, store_root):
    store = TableStore(spark, store_root)
    batch = spark.createDataFrame([(1, None, "x"), (1, None, "y")], "a long, b long, v string")
    res = store.load("t", batch, ["a", "b"], order=["v"])
    assert res.rows_affected == 2
    assert store.read("t").count() == 2


def test_new_columns_backfill_only_new_columns(spark, store_root):
    store = TableStore(spark, store_root)
    store.load("t", spark.createDataFrame([(1, "a", 0), (3, "z", 0)], "k long, old string, seq long"), ["k"], order=["seq"])
    batch = spark.createDataFrame(
        [(1, "b", "p", 1), (2, "c", "q", 2), (2, "d", "r", 3)], "k long, old string, new string, seq long"
    )
    res = store.load("t", batch, ["k"], order=["seq"])
    assert res.new_columns == ("new",)
    assert (res.rows_attempted, res.rows_affected) == (3, 3)
    assert rows(store.read("t"), "k", "old", "new") == [(1, "a", "p"), (2, "c", "r"), (3, "z", None)]
    # the column is no longer new: a conflicting key is ignored
    store.load("t", spark.createDataFrame([(3, "z", "s", 4)], "k long, old string, new string, seq long"), ["k"], order=["seq"])
    assert rows(store.read("t"), "k", "old", "new") == [(1, "a", "p"), (2, "c", "r"), (3, "z", None)]


def test_backfill_takes_last_row_even_when_null(spark, store_root):
    store = TableStore(spark, store_root)
    store.load("t", spark.createDataFrame([(1, None, 0)], "k long, old string, seq long"), ["k"], order=["seq"])
    batch = spark.createDataFrame([(1, "b", "p", 1), (1, "c", None, 2)], "k long, old string, new string, seq long")
    store.load("t", batch, ["k"], order=["seq"])
    assert rows(store.read("t"), "k", "old", "new") == [(1, None, None)]


def test_missing_stored_column_reads_null_for_new_rows(spark, store_root):
    store = TableStore(spark, store_root)
    store.load("t", spark.createDataFrame([(1, "a")], "k long, v string"), ["k"])
    store.load("t", spark.createDataFrame([(2,)], "k long"), ["k"])
    assert rows(store.read("t"), "k", "v") == [(1, "a"), (2, None)]


def test_keyless_append_keeps_duplicates(spark, store_root):
    store = TableStore(spark, store_root)
    batch = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    store.load("t", batch)
    store.load("t", batch)
    assert store.read("t").count() == 4


def test_missing_key_column_is_named(spark, store_root):
    store = TableStore(spark, store_root)
    with pytest.raises(ValueError, match="(?i)game_id"):
        store.load("t", spark.createDataFrame([(1,)], "k long"), ["k", "GAME_ID"])


def test_column_names_are_normalized(spark, store_root):
    store = TableStore(spark, store_root)
    df = spark.createDataFrame([(1, 2, "x")], "`Home Team` long, PLAYER_ID long, `a-b` string")
    store.load("t", df, ["player_id"])
    assert store.read("t").columns == ["home_team", "player_id", "a-b"]
    assert F is not None


def test_nested_fields_are_matched_by_name_and_new_ones_kept(spark, store_root):
    store = TableStore(spark, store_root)
    append_documents(store, "d", spark.sql("SELECT 1L AS id, struct(1L AS a, 2L AS b) AS s"))
    append_documents(store, "d", spark.sql("SELECT 2L AS id, struct(20L AS b, 10L AS a, 'new' AS c) AS s"))
    assert sorted((r.id, r.s.a, r.s.b, r.s.c) for r in store.read("d").collect()) == [(1, 1, 2, None), (2, 10, 20, "new")]


def test_fraction_in_a_whole_number_column_is_refused(spark, store_root):
    store = TableStore(spark, store_root)
    store.load("t", spark.createDataFrame([(1, 1)], "k long, n long"), ["k"])
    with pytest.raises(Exception, match="cannot hold 1.9"):
        store.load("t", spark.createDataFrame([(2, 1.9)], "k long, n double"), ["k"])
    store.load("t", spark.createDataFrame([(3, 2.0)], "k long, n double"), ["k"])
    assert rows(store.read("t"), "k", "n") == [(1, 1), (3, 2)]


@pytest.mark.parametrize("stop_at", ["_write_batch", "_write_spec"])
def test_stopped_backfill_can_be_run_again(spark, store_root, monkeypatch, stop_at):
    store = TableStore(spark, store_root)
    store.load("t", spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string"), ["k"])
    batch = spark.createDataFrame([(1, "x", "new")], "k long, v string, w string")

    def stopped(self, *args):
        real(self, *args) if stop_at == "_write_batch" else None
        raise RuntimeError("stopped")

    real = getattr(TableStore, stop_at)
    with monkeypatch.context() as m, pytest.raises(RuntimeError, match="stopped"):
        m.setattr(TableStore, stop_at, stopped)
        store.load("t", batch, ["k"])
    store.load("t", batch, ["k"])
    assert rows(store.read("t"), "k", "v", "w") == [(1, "a", "new"), (2, "b", None)]


def test_latest_versions_are_dealt_by_key_before_they_are_sorted(spark, capsys):
    rows = spark.createDataFrame([(1, 1, "old"), (1, 2, "new"), (None, 1, "old"), (None, 3, "new")], "k long, at long, state string")
    latest = latest_per_key(rows, ["k"], "at")
    latest.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Sort [" not in plan[plan.index("Exchange") :]
    assert sorted(map(tuple, latest.collect()), key=str) == [(1, 2, "new"), (None, 3, "new")]


def test_large_tables_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(versions, "ROWS_PER_TASK", 10)
    rows = spark.range(1001).selectExpr("id % 1000 AS k", "id AS at")
    latest = latest_per_key(rows, ["k"], "at", versions.tasks_for(rows))
    assert latest.rdd.getNumPartitions() == 101 and latest.count() == 1000
    assert latest.filter("k = 0").first().at == 1000
