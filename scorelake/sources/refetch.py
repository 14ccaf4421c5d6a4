"""Fetching that survives failures: bounded retries, and runs that ask only for what is missing.

Every run appends one row for each path it requested, with the body if it landed.
That table is the whole memory of the fetches: what landed, how often a path was
requested and how its last request ended.  A run is written in one go, so one
that stopped half-way left nothing and is simply repeated.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.operators.documents import append_documents
from scorelake.operators.tables import TableStore

KEY = ["feed", "path"]
FETCHES = "feed string, path string, requests bigint, landed boolean, status_code bigint, source_id string, body string, error string"


@dataclass(frozen=True)
class Response:
    """An answer of the source; ``source_id`` is its own name for it and ``sha256`` the checksum it declared, if any."""

    status_code: int
    body: str | None = None
    sha256: str | None = None
    source_id: str | None = None

    def landed(self) -> bool:
        """Whether the body came, and came as declared."""
        if self.status_code != 200 or self.body is None:
            return False
        return self.sha256 is None or hashlib.sha256(self.body.encode()).hexdigest() == self.sha256.lower()


def fetch_missing(
    store: TableStore,
    table: str,
    paths: DataFrame,
    fetcher: Callable[[pd.Series, int], Response],
    most_requests: int = 2,
    tasks: int | None = None,
) -> DataFrame:
    """Request every path of ``paths`` that has not landed; return those that still have not.

    ``fetcher(row, n)`` gets a row of ``paths`` and how many requests for it this one
    makes, those of earlier runs included.  A path is requested until it lands, at
    most ``most_requests`` times in a run.  What the fetcher raises counts as a failed
    request of that path and is kept in ``error``.  ``tasks`` bounds how many paths are
    requested at a time.  ``paths`` has ``feed`` and ``path``, each pair once, and any
    columns the fetcher needs; rows without a path are left out.
    """
    todo = paths.filter("path IS NOT NULL")
    run = 1
    if store.exists(table):
        earlier = store.read(table)
        run += earlier.agg(F.max("run")).first()[0] or 0
        asked = earlier.groupBy(*KEY).agg(F.sum("requests").alias("requests before"), F.max("landed").alias("has landed"))
        todo = todo.join(asked, KEY, "left").filter("NOT coalesce(`has landed`, false)").drop("has landed")
        todo = todo.withColumn("requests before", F.coalesce("requests before", F.lit(0)))
    else:
        todo = todo.withColumn("requests before", F.lit(0))

    def request(row: pd.Series) -> tuple:
        last, error = Response(0), None
        for n in range(1, most_requests + 1):
            try:
                last = fetcher(row, int(row["requests before"]) + n)
                error = None
            except Exception as failure:  # whatever a source's client raises must not end the other requests
                error = f"{type(failure).__name__}: {failure}"
                continue
            if last.landed():
                return row["feed"], row["path"], n, True, 200, last.source_id, last.body, None
        return row["feed"], row["path"], most_requests, False, last.status_code or None, None, None, error

    def requests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [part.split()[0] for part in FETCHES.split(", ")]
        for batch in batches:
            for _, row in batch.iterrows():  # one body at a time is held in memory
                yield pd.DataFrame([request(row)], columns=names).astype({"status_code": "Int64"})

    todo = todo.repartition(tasks, *KEY) if tasks else todo.repartition(*KEY)
    append_documents(store, table, todo.mapInPandas(requests, FETCHES).withColumn("run", F.lit(run).cast("bigint")))
    return store.read(table).filter((F.col("run") == run) & ~F.col("landed")).select(*KEY, "requests", "status_code", "error")


def landed_payloads(store: TableStore, table: str) -> DataFrame:
    """``feed, path, source_id, body, run`` of everything that landed, each path once."""
    return store.read(table).filter("landed").select(*KEY, "source_id", "body", "run")


def fetch_history(store: TableStore, table: str) -> DataFrame:
    """One row per feed and path: all requests, the run and response that landed, and the last status received."""
    landed = F.col("landed")
    return store.read(table).groupBy(*KEY).agg(
        F.sum("requests").alias("requests"),
        F.max(F.when(landed, F.col("run"))).alias("landed_run"),
        F.max(F.when(landed, F.col("source_id"))).alias("source_id"),
        F.max_by("status_code", F.when(F.col("status_code").isNotNull(), F.col("run"))).alias("last_status"),
    )
