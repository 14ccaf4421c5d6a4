"""Approximate nearest neighbours with a forest of hash prefixes.

Rows are dealt into shards that fit in memory.  In a shard, each tree gives every
vector a string of 32 hyperplane signs and keeps these strings sorted, so the
rows that share a prefix lie side by side.  A query first descends to its longest
matches, then ascends in all trees at once, and scores the rows that join.  It
stops once a row as near as the worst one still wanted would
have shared such a prefix in some tree with the chance asked for.  Near copies
are thus found among a few rows, while vectors without close neighbours make
the search read more of the shard, in the end all of it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorelake.llm.grid import cells, parts, runs_of_one_size, usable_vectors

SIGNS = 32


class PrefixForest:
    """Sorted hash strings of the vectors of one shard, in several trees.

    A last component makes all hashed rows equally long, so that the angle to a
    query falls as their inner product grows.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, trees: int):
        by_id = np.argsort(ids, kind="stable")
        self.ids, self.vectors, self.trees = ids[by_id], vectors[by_id], trees
        size = vectors.shape[1]
        self.planes = np.random.default_rng(size).standard_normal((size + 1, trees * SIGNS), dtype=np.float32)
        self.unit = np.abs(vectors).max()
        lengths = np.sqrt(np.square(self.vectors / self.unit).sum(axis=1))
        self.longest = lengths.max()
        hashes = self.hashes(self.vectors / self.unit / self.longest, np.sqrt(np.maximum(0, 1 - np.square(lengths / self.longest))))
        self.rows = np.argsort(hashes, axis=0, kind="stable").T.ravel()
        self.strings = np.sort(hashes, axis=0).T.ravel()

    def hashes(self, vectors: np.ndarray, last: np.ndarray) -> np.ndarray:
        """One number for each vector and tree: the tree's place, then the signs."""
        tree = np.arange(self.trees, dtype=np.uint64) << np.uint64(SIGNS)
        out = np.empty((len(vectors), self.trees), dtype=np.uint64)
        for a in range(0, len(vectors), 2048):
            part = np.column_stack((vectors[a : a + 2048], last[a : a + 2048])).astype(np.float32)
            signs = np.packbits(part @ self.planes > 0, axis=1)
            out[a : a + 2048] = signs.view(">u4") + tree
        return out

    def longest_match(self, strings: np.ndarray) -> int:
        """The longest prefix, in signs, that some tree shares with a query's ``strings``."""
        at = np.searchsorted(self.strings, strings)
        beside = np.stack([self.strings[np.minimum(at, len(self.strings) - 1)], self.strings[np.maximum(at, 1) - 1]])
        return max(0, SIGNS - int((beside ^ strings).min()).bit_length())

    def search(self, query_id: int, query: np.ndarray, strings: np.ndarray, k: int, likely: int, recall: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the ``k`` nearest rows found, nearest first.

        ``likely`` of the nearest rows overall may lie in this shard.
        """
        scores, seen = np.full(len(self.ids), -np.inf), np.zeros(len(self.ids), dtype=bool)
        length = np.sqrt(np.square(query / np.abs(query).max()).sum()) * np.abs(query).max() * self.longest * self.unit
        in_one_tree = 1 - (1 - recall) ** (1 / self.trees)  # the chance that makes ``recall`` over all trees
        itself = np.searchsorted(self.ids, query_id)
        prefix = self.longest_match(strings)
        while True:
            rest = np.uint64((1 << (SIGNS - prefix)) - 1)
            first = np.searchsorted(self.strings, strings & ~rest)
            n = np.searchsorted(self.strings, strings | rest, side="right") - first
            if n.sum() <= likely and prefix:
                prefix -= 1
                continue
            joined = np.zeros(len(self.ids), dtype=bool)
            joined[self.rows[np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())]] = True
            new = np.flatnonzero(joined & ~seen)
            seen = joined
            score = np.einsum("ij,j->i", self.vectors[new], query)
            scores[new] = np.where(np.isnan(score), -np.inf, score)
            if itself < len(self.ids) and self.ids[itself] == query_id:
                scores[itself] = -np.inf
            if prefix == 0:
                break
            reached = scores[seen]
            worst = np.partition(reached, -likely)[-likely] if len(reached) > likely else -np.inf
            if worst == -np.inf:
                prefix -= 1
                continue
            # Chance that a row as near as the worst one agrees with the query on one sign.
            alike = 1 - math.acos(min(1.0, max(-1.0, worst / length))) / math.pi
            enough = SIGNS if alike == 1 else int(math.log(in_one_tree) / math.log(max(alike, 1e-9)))
            if prefix <= enough:
                break
            prefix = (prefix + enough) // 2  # nearer rows on the way allow for a longer prefix
        found = np.flatnonzero(seen & (self.ids != query_id))
        if len(found) > k:
            bar = np.partition(scores[found], -k)[-k]
            above = found[scores[found] > bar]
            found = np.concatenate((above, found[scores[found] == bar][: k - len(above)]))
        found = found[np.lexsort((self.ids[found], -scores[found]))]
        return self.ids[found], scores[found]


def nearest_vectors(
    vectors: DataFrame,
    is_query: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = 20,
    recall: float = 0.9,
    trees: int = 64,
    most_rows: int = 262144,
) -> DataFrame:
    """``query_id, rank, id, score``: for each query the ``k`` nearest other rows found.

    Nearness is the inner product in double precision, ties go to the smaller id,
    and a row at the ``k``-th place is found with the chance ``recall`` or more.
    Queries are the rows for which ``is_query`` holds.  ``most_rows`` bounds the
    rows, and so the memory, of a shard.

    Rows without an id take no part, nor do vectors that are null, empty, zero or
    hold a null or non-finite component.  Vectors are compared with those of
    their own length.  Of rows that repeat an id, one counts; rows that repeat a
    vector all count.  A query with fewer than ``k`` candidates gets them all, and
    an empty table gives an empty result.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = usable_vectors(vectors, id_col, vector_col, F.coalesce(is_query, F.lit(False)).alias("is query")).filter(F.exists("vector", lambda x: x != 0))
    n_rows, n_queries = rows.agg(F.count("*"), F.count_if("is query")).first()
    shards = max(parts(n_rows, 8192, 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))), math.ceil(n_rows / most_rows))
    groups = parts(n_queries, 65536, n_queries)
    mean = k / shards
    likely = min(k, math.ceil(mean + math.sqrt(mean)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}
        forests: dict[int, PrefixForest] = {}
        for streams, size, part in runs_of_one_size(batches):
            if not streams:
                held.setdefault(size, []).append((part["id"], part["vector"]))
                continue
            if size in held:
                ids, matrices = zip(*held.pop(size), strict=True)
                forests[size] = PrefixForest(np.concatenate(ids), np.concatenate(matrices), trees)
            if size not in forests:
                continue
            forest = forests[size]
            scaled = part["vector"] / np.abs(part["vector"]).max(axis=1, keepdims=True)
            strings = forest.hashes(scaled, np.zeros(len(scaled)))
            found = [forest.search(i, v, s, k, likely, recall) for i, v, s in zip(part["id"].tolist(), part["vector"], strings, strict=True)]
            query = np.repeat(part["id"], [len(ids) for ids, _ in found])
            ids, scores = (np.concatenate(c) for c in zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(ids), pa.array(scores)], ["query_id", "id", "score"])

    columns = ["id", "size", "vector"]
    found = cells(rows.select(*columns), rows.filter("`is query`").select(*columns), shards, groups).mapInArrow(run, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")
