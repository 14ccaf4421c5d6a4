"""Event loads on small hand-built feeds: type filter, lowest match wins,
early stop, single-match rules, missing files and resumption."""

from pyspark.sql import functions as F

from scorelake.operators.tables import TableStore
from scorelake.plans import football
from scorelake.sources.documents import read_event_payloads, read_match_payloads

EVENT_SCHEMA = (
    "id string, `index` long, period long, minute long, second long, type struct<id:long,name:string>, team struct<id:long,name:string>, "
    "player struct<id:long,name:string>, location array<double>, "
    "shot struct<xg:double,end_location:array<double>,outcome:struct<id:long,name:string>>, "
    "file_path string, fetched_at timestamp"
)
MATCH_SCHEMA = (
    "match_id long, competition struct<competition_id:long>, season struct<season_id:long>, "
    "source_file string, fetched_at timestamp"
)


def _events(spark, rows):
    import datetime as dt

    t = dt.datetime(2024, 1, 1)
    data = [
        (i, n, 1, 0, n, (1, ty), (5, "T"), (9, "P"), loc, (0.1, [118.0, 40.0, 1.0], (97, "Goal")), f"events/{m}.json", t)
        for i, n, ty, m, loc in rows
    ]
    return spark.createDataFrame(data, EVENT_SCHEMA)


def _feed(spark, ids, comp=43, season=106):
    import datetime as dt

    return spark.createDataFrame(
        [(m, (comp,), (season,), f"matches/{comp}/{season}.json", dt.datetime(2024, 1, 1)) for m in ids], MATCH_SCHEMA
    )


def _ids(df):
    return sorted((r.id, r.match_id) for r in df.select("id", "match_id").collect())


def test_type_filter_is_exact(spark, store_root):
    store = TableStore(spark, store_root)
    ev = _events(spark, [("a", 1, "Shot", 1, [1.0, 2.0]), ("b", 2, "shot", 1, [1.0, 2.0]), ("c", 3, "Pass", 1, [1.0, 2.0])])
    football.load_match_events(store, "events", ev, "Shot")
    assert _ids(store.read("events")) == [("a", 1)]


def test_id_in_two_matches_stays_with_lower_match_and_rerun_adds_nothing(spark, store_root):
    store = TableStore(spark, store_root)
    ev = _events(spark, [("a", 1, "Shot", 20, [1.0, 2.0]), ("a", 5, "Shot", 10, [1.0, 2.0]), ("b", 2, "Shot", 20, [1.0, 2.0, 3.0])])
    rep = football.load_match_events(store, "events", ev)
    assert rep.events_inserted == 2
    assert _ids(store.read("events")) == [("a", 10), ("b", 20)]
    view = football.stored_events(store).filter(F.col("id") == "b").collect()[0]
    assert view.location is None and view.location_raw == [1.0, 2.0, 3.0]
    assert tuple(view.end_location) == (118.0, 40.0, 1.0)
    again = football.load_match_events(store, "events", ev)
    assert again.events_inserted == 0
    assert store.read("events").count() == 2


def test_events_without_an_id_are_stored_once(spark, store_root):
    store = TableStore(spark, store_root)
    nameless = [(None, 1, "Shot", 1, [1.0, 2.0])]
    for rows, inserted in ((nameless, 1), (nameless, 0), ([(None, 9, "Shot", 1, [1.0, 2.0])], 1)):
        assert football.load_match_events(store, "events", _events(spark, rows)).events_inserted == inserted


def test_competition_load_reports_missing_files_and_stops_when_nothing_is_new(spark, store_root):
    store = TableStore(spark, store_root)
    feed = _feed(spark, [1, 2, 3])
    ev = _events(spark, [("a", 1, "Shot", 1, [1.0, 2.0]), ("b", 1, "Shot", 2, [130.0, 2.0]), ("z", 1, "Shot", 9, [1.0, 2.0])])
    rep = football.load_competition(spark, store, feed, ev)
    assert rep.new_matches == 3 and not rep.stopped_early
    assert sorted(r[0] for r in rep.missing.collect()) == [3]
    assert [tuple(r) for r in rep.violations.select("id", "axis").collect()] == [("b", "x")]
    assert _ids(store.read("events")) == [("a", 1), ("b", 2)]
    outcomes = {r.match_id: r.outcome for r in rep.outcomes.collect()}
    assert outcomes == {1: "inserted", 2: "inserted", 3: "none_found"}
    again = football.load_competition(spark, store, feed, ev)
    assert again.stopped_early and store.read("matches").count() == 3


def test_single_match_processes_events_even_when_not_in_feed(spark, store_root):
    store = TableStore(spark, store_root)
    feed = _feed(spark, [1])
    ev = _events(spark, [("a", 1, "Shot", 7, [1.0, 2.0]), ("b", 1, "Shot", 1, [1.0, 2.0])])
    football.load_single_match(store, feed, ev, 7)
    assert _ids(store.read("events")) == [("a", 7)]
    assert store.read("matches").count() == 0
    football.load_single_match(store, feed, ev, 1)
    football.load_single_match(store, feed, ev, 1)
    assert store.read("matches").count() == 1
    assert _ids(store.read("events")) == [("a", 7), ("b", 1)]


def test_resume_after_matches_stored_without_events(spark, store_root):
    from scorelake.operators.documents import append_documents

    store = TableStore(spark, store_root)
    feed = _feed(spark, [1, 2])
    ev = _events(spark, [("a", 1, "Shot", 1, [1.0, 2.0]), ("b", 1, "Shot", 2, [1.0, 2.0])])
    append_documents(store, "matches", feed)
    assert football.load_competition(spark, store, feed, ev).stopped_early
    football.load_competition(spark, store, feed, ev, process_all=True)
    assert _ids(store.read("events")) == [("a", 1), ("b", 2)]
    assert store.read("matches").count() == 2


def test_half_loaded_matches_are_found_and_completed(spark, store_root):
    from scorelake.operators.documents import append_documents

    store = TableStore(spark, store_root)
    feed = _feed(spark, [1, 2, 3])
    ev = _events(spark, [("a", 1, "Shot", 1, [1.0, 2.0]), ("b", 1, "Shot", 2, [1.0, 2.0]), ("c", 2, "Shot", 2, [1.0, 2.0])])
    football.load_match_events(store, "events", ev.filter("id != 'c'"))
    append_documents(store, "matches", feed)
    assert [r.match_id for r in football.half_loaded_matches(store, "events", ev).collect()] == [2]
    report = football.load_competition(spark, store, feed, ev, process_all=True)
    assert [(r.match_id, r.events_inserted) for r in report.outcomes.collect()] == [(2, 1)]
    assert [r.match_id for r in report.missing.collect()] == [3]
    assert _ids(store.read("events")) == [("a", 1), ("b", 2), ("c", 2)]


def test_json_payload_files_load_like_the_landed_tables(spark, store_root, tmp_path):
    feed = _feed(spark, [1, 2])
    ev = _events(spark, [("a", 1, "Shot", 1, [1.0, 2.0]), ("b", 1, "Shot", 2, [3.0, 4.0]), ("c", 2, "Pass", 2, [1.0, 2.0])])

    def write(path, docs):
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("[" + ",".join(docs.toJSON().collect()) + "]")

    write(tmp_path / "matches/43/106.json", feed.drop("source_file", "fetched_at"))
    for match in (1, 2):
        write(tmp_path / f"events/{match}.json", ev.filter(F.col("file_path") == f"events/{match}.json").drop("file_path", "fetched_at"))

    landed, payloads = TableStore(spark, f"{store_root}/landed"), TableStore(spark, f"{store_root}/payloads")
    football.load_competition(spark, landed, feed, ev)
    football.load_competition(spark, payloads, read_match_payloads(spark, str(tmp_path)), read_event_payloads(spark, str(tmp_path)))
    rows = lambda store: sorted(map(tuple, football.stored_events(store).collect()))
    assert len(rows(landed)) == 2 and rows(payloads) == rows(landed)
    assert sorted(r.match_id for r in payloads.read("matches").collect()) == [1, 2]
