"""Fields and revisions of fetched bodies, and damaged files; all bodies are made up for the tests."""

import json

import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from scorelake.functions.json_text import parse, spelled
from scorelake.plans.payload_changes import _documents_of_bodies, document_revisions, field_drift
from scorelake.plans.zone_report import catalog_report
from tests.test_payloads import landed


def test_equal_values_have_one_spelling():
    assert spelled(parse('{"b": [60.0, 6e1, -0.0], "a": "\\u00e9"}')) == spelled(parse('{"a":"é","b":[60,60,0]}')) == '{"a":"\\u00e9","b":[60,60,0]}'
    assert spelled(parse("12345678901234567890.5")) != spelled(parse("12345678901234567890.25")) and spelled(parse("1e400")) == "1E+400"
    with pytest.raises(ValueError):
        parse("[NaN]")


def test_fields_with_their_types_and_times(spark):
    bodies = ['[{"id": 1, "shot": {"xg": 0.5}}, {"id": "x", "tags": [[{"a": null}], true]}]', '[{"id": 2.5}]', "[{", "3", '{"\\ud800": 1}']
    found = field_drift(landed(spark, [(f"events/{n}.json", 200, b, "right") for n, b in enumerate(bodies)] + [("events/1.json", 404, '{"lost": 1}', "right")]))
    assert {r.field: (r.types, r.payloads, r.first_seen.hour, r.last_seen.hour) for r in found.collect()} == {
        "[].id": (["number", "string"], 2, 0, 1), "[].shot": (["object"], 1, 0, 0), "[].shot.xg": (["number"], 1, 0, 0),
        "[].tags": (["array"], 1, 0, 0), "[].tags[][].a": (["null"], 1, 0, 0), "?": (["number"], 1, 4, 4),
    }


def test_revisions_of_documents(spark):
    first = [{"id": "a", "minute": 60, "team": {"name": "Reds", "coach": None}, "at": [1, 2]}, {"id": "a", "minute": 1}, {"id": "gone"}, {"minute": 5}]
    second = [{"id": "new"}, {"at": [1.0, 3], "team": {"name": "Blues"}, "minute": 60.0, "id": "a", "late": {"by": 2}}]
    rows = [
        ("events/1.json", 200, json.dumps(first), "right"), ("events/1.json", 200, json.dumps(first)[:-1], "right"), ("events/1.json", 500, "[]", "right"),
        ("events/1.json", 200, json.dumps(first, indent=3), "right"), ("events/1.json", 200, json.dumps(second), "right"),
        ("events/2.json", 200, json.dumps(second), "right"), ("matches/1/2.json", 200, '[{"match_id": 7, "home_score": 1}]', "right"),
        ("matches/1/2.json", 200, '[{"match_id": 7.0}]', "right"), ("shotchartdetail/1", 200, "[]", "right"), ("events/3.json", 200, None, None),
    ]
    found = document_revisions(landed(spark, rows))
    assert {tuple(r)[1:] for r in found.collect()} == {
        ("a", 3, 4, "team.name", "changed", '"Reds"', '"Blues"'), ("a", 3, 4, "at", "changed", "[1,2]", "[1,3]"), ("a", 3, 4, "late.by", "added", None, "2"),
        ("gone", 3, 4, "", "removed", '{"id":"gone"}', None), ("new", 3, 4, "", "added", None, '{"id":"new"}'),
        ("7", 6, 7, "home_score", "removed", "1", None),
    }
    assert document_revisions(landed(spark, rows).limit(0)).count() == 0


def test_bodies_are_taken_apart_one_at_a_time():
    bodies = ['[{"id": "a", "n": 1.0}, {"id": "a"}, {"n": 2}, {"id": 7}]', "[]", '[{"id": "b"}]']
    batch = pa.RecordBatch.from_pydict({"payload_id": [1, 2, None], "body": bodies, "document_key": ["id"] * 3})
    found = [part.to_pylist() for part in _documents_of_bodies(iter([batch]))]
    assert [[(d["payload_id"], d["document_id"], d["document"]) for d in part] for part in found] == [
        [(1, "a", '{"id":"a","n":1}'), (1, "7", '{"id":7}')], [], [(None, "b", '{"id":"b"}')]
    ]


def test_a_report_in_the_catalog_is_never_overwritten(spark):
    name = "zone_report_kept"
    try:
        assert catalog_report(spark.range(3), name).count() == 3
        with pytest.raises(AnalysisException):
            catalog_report(spark.range(5), name)
        assert spark.sql(f"SELECT count(*) FROM {name}").first()[0] == 3
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
