"""How fetched bodies change: the fields a source sends, and revisions of its documents.

Both work on intact bodies only (see ``plans.payloads``).  Spacing, escapes and the
order of keys never count as a change.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorelake.functions.json_text import leaves, parse, spelled, typed_paths
from scorelake.plans.payloads import is_intact

#: The key that names a document, by feed.
DOCUMENT_KEYS = {"matches": "match_id", "events": "id"}


def _fields(body: str) -> list[tuple[str, list[str]]] | None:
    try:
        found: dict[str, set[str]] = {}
        for path, kind in typed_paths(parse(body)):
            found.setdefault(path, set()).add(kind)
    except (ValueError, RecursionError):
        return None
    return [(path, sorted(kinds)) for path, kinds in found.items()]


def field_drift(payloads: DataFrame) -> DataFrame:
    """Per feed and field: the JSON types it had, in how many bodies it came, first and last.

    A field that a source adds, drops or retypes shows in ``first_seen``, ``last_seen``
    or ``types``.  Each body is reduced to its distinct fields before anything is
    shuffled.  Bodies that are not JSON, or nested too deeply to read, have no fields.
    """
    fields = F.udf(_fields, "array<struct<field: string, types: array<string>>>", useArrow=True)
    seen = payloads.filter(is_intact()).select("feed", "fetched_at", F.explode(fields("body")).alias("found")).select("feed", "fetched_at", "found.*")
    return seen.groupBy("feed", "field").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("types")))).alias("types"),
        F.count("*").alias("payloads"), F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"),
    )


def _documents(body: str, key: str) -> list[tuple[str, str]]:
    """The documents of a JSON array by their id as text; the first of repeats counts."""
    found: dict[str, str] = {}
    for document in parse(body):
        name = document.get(key) if isinstance(document, dict) else None
        if name is not None:
            found.setdefault(name if isinstance(name, str) else spelled(name), spelled(document))
    return list(found.items())


def _documents_of_bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents of each body; parsed JSON takes many times its text, so one body at a time is held."""
    for batch in batches:
        for at in range(batch.num_rows):
            payload = batch.slice(at, 1).to_pylist()[0]
            found = _documents(payload["body"], payload["document_key"])
            columns = [[payload["payload_id"]] * len(found), [name for name, _ in found], [document for _, document in found]]
            types = [pa.int64(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["payload_id", "document_id", "document"])


def _changes(old: str | None, new: str | None) -> list[tuple[str, str, str | None, str | None]]:
    if old is None or new is None:
        return [("", "added" if old is None else "removed", old, new)]
    before, after = dict(leaves(parse(old))), dict(leaves(parse(new)))
    changes = []
    for field in sorted(before.keys() | after.keys()):
        was, now = before.get(field), after.get(field)
        if was != now:
            changes.append((field, "added" if was is None else "removed" if now is None else "changed", was, now))
    return changes


def document_revisions(payloads: DataFrame) -> DataFrame:
    """What changed in each match or event between two successive intact fetches of its path.

    One row per field that differs, lists compared whole and null fields taken as
    absent.  A document that only one of the two bodies holds gives a single row with an
    empty field name and its whole text.  Documents without an id are left out.
    Fetches are paired by their ids and times alone; only documents whose text
    differs are looked into.
    """
    intact = payloads.filter(F.col("feed").isin(*DOCUMENT_KEYS) & is_intact() & F.json_array_length("body").isNotNull())
    order = Window.partitionBy("path").orderBy("fetched_at", "payload_id")
    fetches = intact.select("path", "fetched_at", "payload_id").dropDuplicates(["payload_id"])
    pairs = fetches.select("path", F.lag("payload_id").over(order).alias("old_payload_id"), F.col("payload_id").alias("new_payload_id"))
    pairs = pairs.filter("old_payload_id IS NOT NULL")

    key = F.col("feed")
    for feed, name in DOCUMENT_KEYS.items():
        key = F.when(F.col("feed") == feed, name).otherwise(key)
    bodies = intact.dropDuplicates(["payload_id"]).select("payload_id", "body", key.alias("document_key"))
    held = bodies.mapInArrow(_documents_of_bodies, "payload_id bigint, document_id string, document string")
    side = lambda name: held.withColumnsRenamed({"payload_id": f"{name}_payload_id", "document": name}).join(pairs, f"{name}_payload_id")
    both = side("old").join(side("new"), ["path", "old_payload_id", "new_payload_id", "document_id"], "full_outer")
    changes = F.udf(_changes, "array<struct<field: string, change: string, old_value: string, new_value: string>>", useArrow=True)
    differing = both.filter(~F.col("old").eqNullSafe(F.col("new")))
    return differing.select("path", "document_id", "old_payload_id", "new_payload_id", F.explode(changes("old", "new")).alias("difference")).select(
        "path", "document_id", "old_payload_id", "new_payload_id", "difference.*"
    )
