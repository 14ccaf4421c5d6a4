"""Streaming loads equal their batch counterparts whatever the file order
and batch split, and a restart from the saved progress changes nothing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from scorelake.config import new_run_dir
from scorelake.operators.documents import append_documents, unseen_documents
from scorelake.operators.tables import TableStore
from scorelake.plans import football, jobs
from scorelake.plans.shooting import current_shots
from scorelake.streaming.event_stream import landed_stream, start_event_stream
from scorelake.streaming.shot_counts import merge_due, merge_shot_batch, shot_counts, start_shot_count_stream
from tests.test_events import _events


def _land(df_list, folder):
    for i, df in enumerate(df_list):
        df.coalesce(1).write.parquet(f"{folder}/part{i:03d}")


def test_event_stream_keeps_lowest_match_whatever_the_order(spark):
    run = new_run_dir(spark, "t_stream")
    later = _events(spark, [("a", 1, "Shot", 20, [1.0, 2.0]), ("b", 2, "Shot", 20, [1.0, 2.0])])
    earlier = _events(spark, [("a", 4, "Shot", 10, [1.0, 2.0]), ("c", 1, "Pass", 10, [1.0, 2.0])])
    _land([later, earlier], f"{run}/landing")
    store = TableStore(spark, f"{run}/store")
    src = landed_stream(spark, f"{run}/landing/*", later.schema)
    start_event_stream(src, store, f"{run}/ck").awaitTermination()
    got = sorted((r.id, r.match_id) for r in store.read("events").collect())
    assert got == [("a", 10), ("b", 20)]
    start_event_stream(landed_stream(spark, f"{run}/landing/*", later.schema), store, f"{run}/ck").awaitTermination()
    assert store.read("events").count() == 2


def _shot(game, ev, player, zone, made, minute):
    return (game, ev, player, "2023-24", zone, made, dt.datetime(2024, 1, 1, 0, minute))


SHOT_SCHEMA = "game_id string, game_event_id long, player_id long, season string, shot_zone_basic string, shot_made_flag long, fetched_at timestamp"


def test_shot_counts_honour_corrections_across_batches(spark):
    run = new_run_dir(spark, "t_counts")
    first = [_shot("g1", 1, 7, "Mid-Range", 1, 0), _shot("g1", 2, 7, "Mid-Range", 0, 0), _shot("g1", 3, 8, None, None, 0)]
    # a correction, a verbatim repeat and an out-of-date version arriving later
    second = [_shot("g1", 1, 7, "Mid-Range", 0, 5), _shot("g1", 2, 7, "Mid-Range", 0, 0), _shot("g1", 3, 8, None, 1, 9)]
    third = [_shot("g1", 1, 7, "Mid-Range", 1, 1), _shot("g2", 1, 7, "Left Corner 3", 1, 0)]
    frames = [spark.createDataFrame(r, SHOT_SCHEMA) for r in (first, second, third)]
    _land(frames, f"{run}/landing")
    src = landed_stream(spark, f"{run}/landing/*", frames[0].schema)
    start_shot_count_stream(src, f"{run}/counts", f"{run}/ck").awaitTermination()
    everything = frames[0].unionByName(frames[1]).unionByName(frames[2])
    expected = (
        current_shots(everything)
        .groupBy("player_id", "season", "shot_zone_basic")
        .agg(F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("shot_made_flag") == 1).alias("made"))
    )
    got = sorted(tuple(r) for r in shot_counts(spark, f"{run}/counts").select("player_id", "season", "shot_zone_basic", "attempts", "made").collect())
    want = sorted(tuple(r) for r in expected.collect())
    assert got == want
    start_shot_count_stream(landed_stream(spark, f"{run}/landing/*", frames[0].schema), f"{run}/counts", f"{run}/ck").awaitTermination()
    again = sorted(tuple(r) for r in shot_counts(spark, f"{run}/counts").select("player_id", "season", "shot_zone_basic", "attempts", "made").collect())
    assert again == want


@pytest.mark.parametrize("as_folder", [False, True])
def test_streaming_jobs_read_files_and_folders(spark, sf_small, as_folder):
    root = sf_small
    if as_folder:
        root = new_run_dir(spark, "t_folders")
        for table in ("match_events", "shot_chart"):
            spark.read.parquet(f"{sf_small}/{table}.parquet").repartition(3).write.parquet(f"{root}/{table}.parquet")
    events = jobs.match_events_stream_load(spark, root)
    assert sorted(r.id for r in events.select("id").collect()) == sorted(r.id for r in jobs.match_events_load(spark, root).select("id").collect())
    counted = jobs.shot_chart_stream_counts(spark, root).agg(F.sum("attempts")).first()[0]
    assert counted == jobs.shot_latest_version(spark, root).count()


def test_a_stopped_epoch_is_written_again(spark):
    root = new_run_dir(spark, "t_epoch")
    batch = spark.createDataFrame([_shot("g1", 1, 7, "Mid-Range", 1, 0)], SHOT_SCHEMA)
    merge_shot_batch(root, batch, 0)
    log = spark.read.parquet(f"{root}/log").drop("epoch", "attempt")
    log.write.parquet(f"{root}/log/epoch=1/attempt=stopped")  # an attempt that ended before it was done
    for _ in range(2):
        merge_shot_batch(root, spark.createDataFrame([_shot("g1", 2, 7, "Mid-Range", 0, 0)], SHOT_SCHEMA), 1)
    assert [(r.attempts, r.made) for r in shot_counts(spark, root).collect()] == [(2, 1)]


def test_repeats_of_a_shot_with_half_a_key_count_once(spark):
    root = new_run_dir(spark, "t_half_key")
    for epoch, made in enumerate((1, 1, 0)):
        merge_shot_batch(root, spark.createDataFrame([_shot("g1", None, 7, "Mid-Range", made, epoch // 2)], SHOT_SCHEMA), epoch)
    assert [(r.attempts, r.made) for r in shot_counts(spark, root).collect()] == [(1, 0)]


def test_counts_are_right_after_each_epoch_though_few_read_the_log(spark):
    root = new_run_dir(spark, "t_few_merges")
    for epoch in range(7):
        # every epoch lands a new shot and turns the first one from make to miss or back
        rows = [_shot("g1", 0, 7, "Mid-Range", epoch % 2, epoch), _shot("g1", epoch + 1, 7, "Mid-Range", 0, epoch)]
        merge_shot_batch(root, spark.createDataFrame(rows, SHOT_SCHEMA), epoch)
        assert [(r.attempts, r.made) for r in shot_counts(spark, root).collect()] == [(epoch + 2, epoch % 2)]
    merged = {r.epoch for r in spark.read.text(f"{root}/merged").select("epoch").collect()}
    assert merged == {e for e in range(7) if merge_due(e)} and len(merged) < 7
    assert sum(map(merge_due, range(1000))) < 20


def test_a_small_load_is_not_sent_the_ids_of_all_stored_events(spark, capsys):
    store = TableStore(spark, new_run_dir(spark, "t_ids"))
    append_documents(store, "events", spark.range(1000).selectExpr("CAST(id AS string) AS id", "1L AS match_id"))
    fresh = unseen_documents(store, "events", spark.createDataFrame([("7", 1), ("new", 1)], "id string, match_id long"), "id")
    fresh.explain()
    plan = capsys.readouterr().out
    assert [r.id for r in fresh.collect()] == ["new"]
    # only the stored ids that the load repeats reach the comparison that drops them
    assert "LeftSemi" in plan[plan.index("LeftAnti") :]
