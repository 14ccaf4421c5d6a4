"""Fetch one payload per key, distributed over executors.

The caller supplies ``fetcher(key) -> (status, body)``; it runs inside
``mapInPandas`` tasks, so requests are spread over the cluster and the keys
never pass through the driver.  Land the result (key, status, body) before
decoding it with ``from_json``, so a lost executor re-fetches only its task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FETCH_SCHEMA = "request_key string, path string, status_code bigint, body string"


def fetch_by_key(
    keys: DataFrame,
    key_col: str,
    path_col: str,
    fetcher: Callable[[str], tuple[int, str | None]],
    partitions: int | None = None,
) -> DataFrame:
    """``(request_key, path, status_code, body)`` for every distinct key.

    ``partitions`` bounds the number of concurrent fetch tasks (and so the
    request rate against the source).
    """
    todo = keys.select(
        F.col(key_col).cast("string").alias("request_key"), F.col(path_col).alias("path")
    ).distinct()
    if partitions:
        todo = todo.repartition(partitions, "request_key")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for key, path in zip(b["request_key"], b["path"]):  # one body at a time is held in memory
                status, body = fetcher(path)
                yield pd.DataFrame({"request_key": [key], "path": [path], "status_code": [int(status)], "body": [body]})

    return todo.mapInPandas(run, FETCH_SCHEMA)


def file_fetcher(base: str) -> Callable[[str], tuple[int, str | None]]:
    """A fetcher that serves payloads from files below ``base`` (404 when absent).

    ``base`` is a path or URI that every executor can read, in HDFS or an object
    store as well as on a shared disk.
    """

    def fetch(path: str) -> tuple[int, str | None]:
        files, root = FileSystem.from_uri(base)
        full = f"{root}/{path}"
        if files.get_file_info(full).type != FileType.File:
            return 404, None
        with files.open_input_stream(full) as stream:
            return 200, stream.read().decode()

    return fetch
