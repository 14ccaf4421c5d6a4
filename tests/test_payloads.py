"""Loading fetched bodies; all bodies are made up for the tests."""

import datetime as dt
import hashlib
import json

from scorelake.operators.tables import TableStore
from scorelake.sources.fetch import fetch_by_key
from scorelake.sources.refetch import Response, fetch_history, fetch_missing, landed_payloads

SCHEMA = "payload_id long, feed string, path string, status_code long, body string, declared_sha256 string, fetched_at timestamp"


def landed(spark, rows):
    data = []
    for n, (path, status, body, checksum) in enumerate(rows):
        checksum = hashlib.sha256(body.encode()).hexdigest().upper() if checksum == "right" else checksum
        data.append((n, path.split("/")[0], path, status, body, checksum, dt.datetime(2024, 1, 1, n)))
    return spark.createDataFrame(data, SCHEMA)


def shot(id_, place, **more):
    return {"id": id_, "index": 1, "type": {"id": 16, "name": "Shot"}, "location": place, "shot": {"xg": 0.5, "end_location": [118, 40]}, **more}


def payloads(spark):
    matches = json.dumps([{"match_id": 7}, {"match_id": 8}, {"match_id": 7}, {"match_id": 9}])
    seven = json.dumps([shot("a", [100, 40], odd_field=[1]), shot("a", [1, 1]), {"id": "p", "type": {"name": "Pass"}}], indent=1)
    return landed(spark, [
        ("matches/43/106.json", 200, matches, "right"), ("events/8.json", 200, json.dumps([shot("a", [2, 2]), shot("b", [130, 40])]), "right"),
        ("events/7.json", 200, seven, "right"), ("events/9.json", 200, "[{", "0" * 64), ("events/9.json", 404, "not found", None),
        ("events/9.json", 200, '{"id": "x"}', "right"), ("events/9.json", 200, None, None), ("events/5.json", 200, json.dumps([shot("z", [3, 3])]), "right"),
    ])


def test_failing_requests_are_retried_and_later_runs_ask_only_for_the_rest(spark, store_root):
    answers = {
        "good": [Response(200, "a")], "late": [Response(500), Response(200, "b", "0" * 64), Response(200, "c", hashlib.sha256(b"c").hexdigest().upper(), "c3")],
        "broken": [], "lost": [Response(404, "gone")],
    }
    paths = spark.createDataFrame([("f", p) for p in answers] + [("f", None)], "feed string, path string")
    store = TableStore(spark, store_root)
    fetcher = lambda row, n: answers[row["path"]][n - 1]
    missing = {r.path: (r.requests, r.status_code, r.error) for r in fetch_missing(store, "fetches", paths, fetcher).collect()}
    out_of_range = "IndexError: list index out of range"
    assert missing == {"late": (2, 200, None), "broken": (2, None, out_of_range), "lost": (2, 404, out_of_range)}
    assert {r.path for r in fetch_missing(store, "fetches", paths, fetcher).collect()} == {"broken", "lost"}
    assert {(r.path, r.body, r.run) for r in landed_payloads(store, "fetches").collect()} == {("good", "a", 1), ("late", "c", 2)}
    history = {r.path: (r.requests, r.landed_run, r.source_id, r.last_status) for r in fetch_history(store, "fetches").collect()}
    assert history == {"good": (1, 1, None, 200), "late": (3, 2, "c3", 200), "broken": (4, None, None, None), "lost": (4, None, None, 404)}


def counted_bodies():
    """A source of made-up bodies, and the number of its bodies that a task still holds."""
    held = []

    class Body(str):
        def __del__(self):
            held.pop()

    def body(text):
        held.append(1)
        return Body(text)

    return body, lambda: len(held)


def test_few_fetched_bodies_are_held_at_a_time(spark):
    body, held = counted_bodies()
    paths = spark.range(50).selectExpr("'events' AS feed", "concat('p', id) AS path").coalesce(1)
    fetched = fetch_by_key(paths, "path", "path", lambda path: (held(), body(path)), partitions=1).collect()
    assert len(fetched) == 50 and all(r.body == r.path for r in fetched) and max(r.status_code for r in fetched) < 5


def test_few_bodies_of_a_resumable_fetch_are_held_at_a_time(spark, store_root):
    body, held = counted_bodies()
    paths = spark.range(50).selectExpr("'events' AS feed", "concat('p', id) AS path").coalesce(1)
    store = TableStore(spark, store_root)
    fetch_missing(store, "fetches", paths, lambda row, n: Response(200, body(row["path"]), source_id=str(held())), tasks=1)
    landed_rows = landed_payloads(store, "fetches").collect()
    assert len(landed_rows) == 50 and max(int(r.source_id) for r in landed_rows) < 5
