"""Near-duplicate embedding vectors by random-hyperplane hashing.

Every vector gets one bucket in each of several tables: the signs of its
products with a table's random hyperplanes.  Vectors at cosine ``c`` agree on a
sign with probability ``1 - acos(c)/pi``, so the number of tables follows from
the share of links to be found.  Vectors that share a bucket are compared
exactly, in double precision, in blocks; a pair that met in an earlier table is
not counted again.  Only per-vector counts and a spanning set of links leave
the comparison, never all pairs of a group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.llm.buckets import Group, compare_in_buckets, local_components
from scorelake.llm.components import connected_components
from scorelake.llm.storage import stored


def table_layout(n_vectors: int, min_cosine: float, recall: float, bucket_rows: int = 200) -> tuple[int, int]:
    """Signs per table, for about ``bucket_rows`` unrelated vectors in a bucket,
    and tables, for a share ``recall`` of the links at exactly ``min_cosine``."""
    signs = min(60, max(8, math.ceil(math.log2(max(1, n_vectors) / bucket_rows))))
    together = (1 - math.acos(min_cosine) / math.pi) ** signs
    return signs, max(1, math.ceil(math.log(1 - recall) / math.log(1 - together)))


def link_embeddings(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    min_cosine: float = 0.95,
    recall: float = 0.9999,
) -> DataFrame:
    """``id, n_links, component_id, kept`` for every row of ``vectors``.

    ``n_links`` counts the other vectors at ``min_cosine`` or more,
    ``component_id`` is the smallest id reachable over links and ``kept`` marks
    the row that carries it.  Vectors that are null, empty, zero or hold a null
    or non-finite component link with nothing, as do rows without an id (their
    ``component_id`` is null and they are kept).  Vectors of different lengths
    never link.  Rows that repeat an id with the same vector count as further
    vectors.  Other columns of ``vectors`` are ignored.
    """
    number = F.col("vector")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    usable = F.coalesce(
        ~F.exists(number, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf)) & F.exists(number, lambda x: x != 0),
        F.lit(False),
    )
    copies = stored(
        rows.filter(usable & F.col("id").isNotNull()).groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")),
        "distinct-vectors",
    )
    signs, tables = table_layout(copies.count(), min_cosine, recall)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        weights = 2 ** np.arange(signs, dtype=np.int64)
        for batch in batches:
            vector = batch.column("vector")
            sizes = vector.value_lengths().to_numpy()
            flat, starts = vector.flatten().to_numpy(), np.concatenate(([0], np.cumsum(sizes)))
            keys = np.empty((len(sizes), tables), dtype=np.int64)
            for size in np.unique(sizes).tolist():
                if size not in planes:
                    planes[size] = np.random.default_rng(size).standard_normal((size, tables * signs))
                at = np.flatnonzero(sizes == size)
                x = flat[starts[at][:, None] + np.arange(size)]
                positive = (x / np.abs(x).max(axis=1, keepdims=True)) @ planes[size] > 0
                keys[at] = positive.reshape(len(at), tables, signs) @ weights
            packed = [flat[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("copies"), pa.array(packed, pa.binary()),
                 pa.array([k.tobytes() for k in keys], pa.binary()), pa.array(list(keys), pa.list_(pa.int64()))],
                ["id", "copies", "packed", "keys", "key"],
            )

    buckets = (
        copies.mapInArrow(hashed, "id long, copies long, packed binary, keys binary, key array<long>")
        .select("id", "copies", "packed", "keys", F.posexplode("key").alias("table_no", "key"))
        .withColumn("bucket", F.xxhash64("table_no", "key", F.length("packed")))
        .drop("key")
    )

    def compare(group: Group, left: np.ndarray, right: np.ndarray) -> pa.RecordBatch | None:
        x = np.frombuffer(b"".join(group["packed"]), dtype=np.float64).reshape(len(group["id"]), -1)
        x = x / np.abs(x).max(axis=1, keepdims=True)
        x = x / np.sqrt((x * x).sum(axis=1, keepdims=True))
        a, b = np.nonzero(x[left] @ x[right].T >= min_cosine)
        a, b = left[a], right[b]
        once = a < b if left is right else np.ones(len(a), dtype=bool)
        a, b = a[once], b[once]
        keys = np.frombuffer(b"".join(group["keys"]), dtype=np.int64).reshape(len(x), -1)
        for earlier in range(int(group["table_no"][0])):
            new = keys[a, earlier] != keys[b, earlier]
            a, b = a[new], b[new]
        if len(a) == 0:
            return None
        links = np.bincount(a, group["copies"][b], len(x)) + np.bincount(b, group["copies"][a], len(x))
        root = local_components(len(x), a, b)
        at = np.flatnonzero(links)
        return pa.RecordBatch.from_arrays(
            [pa.array(group["id"][at]), pa.array(group["id"][root[at]]), pa.array(links[at].astype(np.int64))], ["id", "linked", "n"]
        )

    found = stored(compare_in_buckets(buckets, compare, "id long, linked long, n long"), "vector-links")
    components = connected_components(found.select(F.col("id").alias("a"), F.col("linked").alias("b")))
    per_vector = (
        copies.join(found.groupBy("id").agg(F.sum("n").alias("n")), "id", "left")
        .join(components, "id", "left")
        .select("vector", F.col("id").alias("first_id"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component")
    )
    linked = rows.withColumn("vector", F.when(usable & F.col("id").isNotNull(), number)).join(per_vector, "vector", "left")
    component = F.coalesce("component", "first_id", "id")
    return linked.select(
        "id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )
