"""Holding a set of query vectors against all vectors, cell by cell.

Neither side is ever broadcast or gathered: both are dealt into parts by a hash
of their id, and each pair of parts is one Spark partition.  In it the rows of
the side that stays in memory come first and the other side streams past them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Rows = dict[str, np.ndarray]


def usable_vectors(table: DataFrame, id_col: str, vector_col: str, *others: Column) -> DataFrame:
    """``id, size, vector`` and ``others`` of the rows with an id and a whole, finite, non-empty vector."""
    kind = table.schema[vector_col].dataType
    single = isinstance(kind, T.ArrayType) and isinstance(kind.elementType, T.FloatType)
    vector = F.col(f"`{vector_col}`").cast("array<float>" if single else "array<double>")
    rows = table.select(F.col(f"`{id_col}`").cast("long").alias("id"), vector.alias("vector"), *others)
    broken = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf))
    return rows.filter(F.col("id").isNotNull() & (F.size("vector") > 0) & ~broken).withColumn("size", F.size("vector"))


def parts(n_rows: int, rows_per_part: int, enough: int) -> int:
    """Parts of about ``rows_per_part`` rows, but no more than are ``enough`` to keep a cluster busy."""
    return max(1, min(math.ceil(n_rows / rows_per_part), enough))


def cells(resident: DataFrame, streamed: DataFrame, resident_parts: int, streamed_parts: int) -> DataFrame:
    """One partition for each pair of parts, sorted so that the ``resident`` rows stand before the ``streamed``.

    Both tables have the same columns, among them ``id``.  Rows that repeat an
    id stand together, in the order of their other columns.
    """
    def part(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def copied(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = resident.select("*", F.lit(False).alias("streams"), part(resident_parts).alias("row"), copied(streamed_parts).alias("col"))
    right = streamed.select("*", F.lit(True).alias("streams"), copied(resident_parts).alias("row"), part(streamed_parts).alias("col"))
    order = ["streams", "size", "id", *[c for c in resident.columns if c not in ("size", "id")]]
    return (
        left.unionByName(right)
        .repartitionById(resident_parts * streamed_parts, F.col("row") * streamed_parts + F.col("col"))
        .drop("row", "col")
        .sortWithinPartitions(*order)
    )


def runs_of_one_size(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, int, Rows]]:
    """``streams, size, columns`` of consecutive rows alike in both; of rows that repeat an id the first.

    ``vector`` becomes a matrix in double precision with a row for each vector.
    """
    last: tuple[bool, int, int] | None = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        flat = {name: batch.column(i) for i, name in enumerate(batch.schema.names) if name != "vector"}
        rows = {name: values.to_numpy(zero_copy_only=False) for name, values in flat.items() if not pa.types.is_nested(values.type)}
        values = batch.column("vector").flatten().to_numpy().astype(np.float64)
        ends = np.cumsum(rows["size"], dtype=np.int64)
        keys = np.stack([rows["streams"].astype(np.int64), rows["size"].astype(np.int64), rows["id"]])
        before = np.array(last if last is not None else (-1, -1, -1), dtype=np.int64)[:, None]
        changed = keys != np.concatenate((before, keys[:, :-1]), axis=1)
        first = changed.any(axis=0)
        last = tuple(keys[:, -1].tolist())
        starts = np.flatnonzero(changed[:2].any(axis=0)).tolist()
        for a, b in zip([0, *[s for s in starts if s]], [*[s for s in starts if s], batch.num_rows], strict=True):
            size, at = int(rows["size"][a]), first[a:b]
            if not at.any():
                continue
            run = {name: column[a:b][at] for name, column in rows.items()}
            run["vector"] = values[ends[a] - size : ends[b - 1]].reshape(b - a, size)[at]
            for name, column in flat.items():
                if pa.types.is_nested(column.type):
                    run[name] = np.array(column.slice(a, b - a).to_pylist() + [None], dtype=object)[:-1][at]
            yield bool(rows["streams"][a]), size, run
