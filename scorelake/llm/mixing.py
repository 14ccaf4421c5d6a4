"""Mixing sources to target weights by systematic sampling.

Within its source, every document expects the same number of copies, the
source's target over its size.  The expected copies are summed up along the
source, one random offset is added, and a document is taken once for each whole
number its stretch of the sum passes.  As the documents stand in order of
size, the words taken come out close to the target, not only the number of
documents.

The sum needs each document's rank within its source.  A source may hold a third
of all rows, so ranks are taken within cells (source, size class, slice) and
added to the counts of the cells before.  Everything is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorelake.llm.storage import stored


def n_words(text: Column) -> Column:
    """Number of maximal runs free of ASCII white space (0 for null)."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, total: float, max_repeats: float) -> DataFrame:
    """``source, source_size, weight`` with each source's ``target``.

    ``total`` is shared by weight; a source stops at ``max_repeats`` times its
    size and the excess is reshared among the others by weight until none is
    above.  The driver sees a few sums per round, never the sources.
    """
    limit = F.col("source_size") * F.lit(float(max_repeats))
    share = 0.0
    while True:
        capped = limit <= F.col("weight") * F.lit(share)
        fixed, free = sizes.agg(
            F.coalesce(F.sum(F.when(capped, limit)), F.lit(0.0)), F.coalesce(F.sum(F.when(~capped, F.col("weight"))), F.lit(0.0))
        ).first()
        new_share = (total - fixed) / free if free else share
        if new_share <= share * (1 + 1e-12):
            break
        share = new_share
    return sizes.withColumn("target", F.least(limit, F.col("weight") * F.lit(share)))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5.0, 2.0, 1.0),
    total_share: float = 1.5,
    max_repeats: int = 2,
    seed: int = 11,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    rows_per_cell: int = 1_000_000,
) -> DataFrame:
    """``id, text_key, source, size, source_size, target, copies`` for every row of ``docs``.

    Sources in order of code point, null last, get ``weights`` in turn, and all
    of them together ``total_share`` times the words there are.  No document is
    taken more than ``max_repeats`` times.  A document without words has size 0
    and may be taken at no cost; where a whole source has none, its rows have
    0 copies.  The same rows give the same mix.  Rows that repeat an id are
    sampled as documents of their own.
    """
    text = F.col(text_col).cast("string")
    rows = stored(
        docs.select(
            F.col(id_col).cast("long").alias("id"), F.xxhash64(text).alias("text_key"),
            F.col(source_col).cast("string").alias("source"), n_words(text).alias("size"),
        ),
        "document-sizes",
    )
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turns = F.array(*[F.lit(float(w)) for w in weights])
    # One row per source: a dimension, however many documents there are.
    sizes = stored(sizes.withColumn("weight", F.get(turns, F.pmod(place, F.lit(len(weights))))), "source-sizes")
    words, n_docs = sizes.agg(F.coalesce(F.sum("source_size"), F.lit(0)), F.coalesce(F.sum("n_docs"), F.lit(0))).first()
    targets = source_targets(sizes, total_share * words, max_repeats)

    slices = max(16, n_docs // rows_per_cell)
    cell = ["source_key", "size_class", "slice"]
    rows = rows.withColumns({
        "source_key": F.struct("source"),
        "size_class": F.floor(8 * F.log2(F.col("size") + 1)),
        "slice": F.pmod(F.xxhash64("id", "text_key"), F.lit(slices)),
    })
    in_source = Window.partitionBy("source_key").orderBy("size_class", "slice").rowsBetween(Window.unboundedPreceding, -1)
    cells = (
        rows.groupBy(*cell).agg(F.count("*").alias("n"))
        .withColumn("before", F.coalesce(F.sum("n").over(in_source), F.lit(0)))
        .join(targets.select(F.struct("source").alias("source_key"), "source_size", "target"), "source_key")
        .select(*cell, "before", "source_size", "target")
    )
    rank = F.col("before") + F.row_number().over(Window.partitionBy(*cell).orderBy("size", "id", "text_key"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("source_key", F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    passed = F.floor(offset + F.col("rank") * rate) - F.floor(offset + (F.col("rank") - 1) * rate)
    return rows.join(cells, cell).withColumn("rank", rank).select(
        "id", "text_key", "source", "size", "source_size", "target", F.least(passed, F.lit(max_repeats)).cast("long").alias("copies")
    )
