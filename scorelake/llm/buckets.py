"""Comparing the rows that share a bucket, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Group = dict[str, np.ndarray]


def _column(values: pa.Array) -> np.ndarray:
    if pa.types.is_binary(values.type):
        out = np.empty(len(values), dtype=object)
        out[:] = values.to_pylist()
        return out
    return values.to_numpy(zero_copy_only=False)


def grouped(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[Group]:
    """The runs of equal ``key`` in sorted batches, each as numpy columns."""
    rest: Group | None = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        now = {name: _column(batch.column(i)) for i, name in enumerate(batch.schema.names)}
        if rest is not None:
            now = {name: np.concatenate((rest[name], now[name])) for name in now}
        cuts = np.flatnonzero(now[key][1:] != now[key][:-1]) + 1
        start = 0
        for end in cuts.tolist():
            yield {name: values[start:end] for name, values in now.items()}
            start = end
        rest = {name: values[start:] for name, values in now.items()}
    if rest is not None:
        yield rest


def compare_in_buckets(
    rows: DataFrame,
    compare: Callable[[Group, np.ndarray, np.ndarray], Iterator[pa.RecordBatch] | None],
    schema: str,
    block_rows: int = 1024,
) -> DataFrame:
    """Apply ``compare`` to all rows that share a ``bucket``, whatever its size.

    ``rows`` has ``bucket`` (long), ``id`` (long) and any payload.  A bucket of
    more than ``block_rows`` rows is dealt into blocks by a hash of ``id``, and
    each pair of blocks becomes a group of its own, so no task ever holds
    more than two blocks of one bucket.  ``compare(group, left, right)`` gets
    the numpy columns of a group and the positions to hold against each other
    (the same ones twice for a block against itself).
    """
    sizes = (
        rows.groupBy("bucket").agg(F.count("*").alias("n_rows")).filter("n_rows > 1")
        .select("bucket", F.ceil(F.col("n_rows") / block_rows).cast("int").alias("blocks"))
    )
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = (
        rows.join(sizes, "bucket")
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("second", F.col("block") > F.col("other"))
        .withColumn("same", F.col("block") == F.col("other"))
        .withColumn("block_pair", F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other")))
        .drop("bucket", "block", "other", "blocks")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in grouped(batches, "block_pair"):
            everyone = np.arange(len(group["id"]))
            if group["same"][0]:
                left = right = everyone
            else:
                left, right = everyone[~group["second"]], everyone[group["second"]]
            if len(left) and len(right) and len(everyone) > 1:
                found = compare(group, left, right)
                if found is not None:
                    yield found

    return dealt.repartition("block_pair").sortWithinPartitions("block_pair").mapInArrow(run, schema)


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` positions, the smallest position linked to it by the pairs ``a, b``."""
    label = np.arange(n)
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        np.minimum.at(new, b, label[a])
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new
