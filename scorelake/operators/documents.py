"""Document collections: stored tables of whole nested documents without a key.

``append_documents`` stores documents unconditionally (a snapshot appended
twice holds every document twice).  ``insert_new_documents`` first drops the
documents whose id is already stored -- an anti join against the stored id
column only -- and keeps duplicates inside the batch, since it compares only
with what is stored.  Documents without an id are compared as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.operators.tables import TableStore


def stored_keys(store: TableStore, table: str, key: str) -> DataFrame | None:
    """The stored values of ``key`` (one column), or None when the table is absent."""
    spec = store.spec(table)
    if spec is None:
        return None
    return store._read(spec).select(key)


def append_documents(store: TableStore, table: str, docs: DataFrame) -> int:
    """Append documents as they are; returns the number appended.

    Creates the collection from the documents' schema on first use; later
    documents may bring new fields at any level.
    """
    spec = store.spec(table)
    if spec is None:
        spec = store.create(table, docs.schema)
    else:
        spec = store.extend(spec, docs.schema)
    return store.append(spec, docs)


def unseen_documents(store: TableStore, table: str, docs: DataFrame, key: str) -> DataFrame:
    """The documents that are not stored: by ``key`` or, where they have none, by all their fields.

    Only the stored keys that ``docs`` hold too are compared, so that what a small load
    moves does not grow with the collection.
    """
    spec = store.spec(table)
    if spec is None:
        return docs
    known, unnamed = store._read(spec), F.col(key).isNull()
    shared = [c for c in known.columns if c in docs.columns]
    whole = F.sha2(F.to_json(F.struct(*[F.col(f"`{c}`") for c in shared])), 256)  # leaves NULL fields out
    repeated = known.select(key).join(docs.select(key), key, "left_semi")
    named = docs.filter(~unnamed).join(repeated, key, "left_anti")
    stored_whole = known.filter(unnamed).select(whole.alias("stored document"))
    return named.unionByName(docs.filter(unnamed).join(stored_whole, whole == F.col("stored document"), "left_anti"))


def insert_new_documents(store: TableStore, table: str, docs: DataFrame, key: str) -> int:
    """Append the documents that are not stored yet; returns how many."""
    return append_documents(store, table, unseen_documents(store, table, docs, key))
