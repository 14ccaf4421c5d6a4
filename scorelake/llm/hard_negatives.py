"""Hard negatives for contrastive training, by a vertical branch-and-bound scan.

An anchor's positives are its nearest rows of the same label; its hard negatives
are rows of other labels that score almost as high as a positive.  Each Arrow
batch of rows is a block of columns, one for each dimension.  An anchor reads
them in descending order of its own magnitudes.  After every few dimensions the
smallest and largest products that the unread columns can still add bound every
row's final score, and rows that can no longer enter any result leave the block's
bitmap.  What remains after the last column has exact scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorelake.llm.grid import Rows, cells, parts, runs_of_one_size, usable_vectors
from scorelake.llm.storage import stored

LOWEST = -(2**62)
COLUMNS_PER_STEP = 8


def quantised(vectors: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Components as whole numbers, of the rows so small that 100 times a score fits a long, and which these are."""
    scaled = np.floor(vectors * scale)
    fits = np.abs(scaled).max(axis=1) < (2**55 / vectors.shape[1]) ** 0.5
    return scaled[fits].astype(np.int64), fits


class Block:
    """The columns of some rows, with the range of each."""

    def __init__(self, rows: Rows, scale: int):
        values, fits = quantised(rows["vector"], scale)
        self.ids, self.labels = rows["id"][fits], rows["label"][fits]
        self.columns = np.ascontiguousarray(values.T)
        if len(self.ids):
            self.low, self.high = self.columns.min(axis=1), self.columns.max(axis=1)

    def scan(self, anchor: np.ndarray, live: np.ndarray, lows: np.ndarray, highs: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and scores of all rows of the bitmap ``live`` that may be among the
        ``k`` best of a window ``lows[i] <= score <= highs[i]``."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.stack([anchor * self.low, anchor * self.high])[:, order]
        unread_low, unread_high = ends.min(axis=0)[::-1].cumsum()[::-1], ends.max(axis=0)[::-1].cumsum()[::-1]
        at, lows = np.flatnonzero(live), lows.copy()
        score = np.zeros(len(at), dtype=np.int64)
        for start in range(0, len(order), COLUMNS_PER_STEP):
            for column in order[start : start + COLUMNS_PER_STEP]:
                score += anchor[column] * self.columns[column][at]
            done = start + COLUMNS_PER_STEP
            least, most = (score + unread_low[done], score + unread_high[done]) if done < len(order) else (score, score)
            useful = np.zeros(len(at), dtype=bool)
            for i, high in enumerate(highs):
                certain = least[(least >= lows[i]) & (most <= high)]
                if len(certain) > k:
                    lows[i] = np.partition(certain, -k)[-k]
                useful |= (most >= lows[i]) & (least <= high)
            at, score = at[useful], score[useful]
            if len(at) == 0:
                break
        return at, score


def best_in_windows(grid: DataFrame, k: int, same_label: bool, scale: int) -> DataFrame:
    """``anchor_id, place, id, score``: the ``k`` best rows in each of an anchor's score windows.

    ``grid`` has anchors with the arrays ``lows`` and ``highs`` before the rows
    they are held against.  Ties go to the smaller id.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors: dict[int, list] = {}
        for streams, size, rows in runs_of_one_size(batches):
            if not streams:
                values, fits = quantised(rows["vector"], scale)
                for vector, row_id, label, lows, highs in zip(values, *[rows[c][fits] for c in ("id", "label", "lows", "highs")], strict=True):
                    best = np.full((2, len(lows), k), LOWEST, dtype=np.int64)
                    anchors.setdefault(size, []).append((vector, row_id, label, np.array(lows), np.array(highs), best))
                continue
            block = Block(rows, scale)
            for vector, row_id, label, lows, highs, best in anchors.get(size, []) if len(block.ids) else []:
                live = ((block.labels == label) == same_label) & (block.ids != row_id)
                at, score = block.scan(vector, live, np.maximum(lows, best[0, :, -1]), highs, k)
                for i in range(len(lows)):
                    inside = (score >= max(lows[i], best[0, i, -1])) & (score <= highs[i])
                    if inside.any():
                        found = np.concatenate((best[:, i], [score[inside], block.ids[at[inside]]]), axis=1)
                        best[:, i] = found[:, np.lexsort((found[1], -found[0]))[:k]]
        for held in anchors.values():
            for _, row_id, _, _, _, best in held:
                place, rank = np.nonzero(best[0] > LOWEST)
                columns = [np.full(len(place), row_id), place, best[1, place, rank], best[0, place, rank]]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "place", "id", "score"])

    found = grid.mapInArrow(run, "anchor_id long, place long, id long, score long")
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    positives: int = 5,
    negatives: int = 5,
    min_percent: int = 80,
    max_percent: int = 100,
    scale: int = 256,
    anchors_per_part: int = 16384,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    A score is the inner product of two vectors whose components ``x`` became
    ``floor(scale * x)``.  For each anchor and each of its ``positives`` best rows
    of the same label, the result holds the ``negatives`` best rows of another
    label that score between ``min_percent`` and ``max_percent`` of the positive.
    Ties go to the smaller id.  Anchors are the rows of ``vectors`` for which
    ``is_anchor`` holds; they are compared with all rows.

    Rows take no part when their id or label is null, or their vector is null,
    empty, holds a null or non-finite component, or is so large that a score could
    overflow.  Vectors are compared with those of their own length.  Of rows that
    repeat an id, one counts.  Anchors without a positive, and positives without
    a row in their window, give no rows, as does an empty table.
    Other columns are ignored.
    """
    spark = vectors.sparkSession
    label = F.col(f"`{label_col}`").cast("long").alias("label")
    rows = usable_vectors(vectors, id_col, vector_col, label, F.coalesce(is_anchor, F.lit(False)).alias("is anchor")).filter("label IS NOT NULL")
    n_rows, n_anchors = rows.agg(F.count("*"), F.count_if("is anchor")).first()
    groups = parts(n_anchors, anchors_per_part, n_anchors)
    strips = parts(n_rows, 2048, 1 + 4 * int(spark.conf.get("spark.sql.shuffle.partitions")) // groups)
    anchors, rows = rows.filter("`is anchor`").drop("is anchor"), rows.drop("is anchor")
    whole = lambda value: F.array(F.lit(value).cast("long"))
    streamed = rows.select("*", whole(None).alias("lows"), whole(None).alias("highs"))

    anywhere = anchors.select("*", whole(LOWEST + 1).alias("lows"), whole(-LOWEST).alias("highs"))
    near = stored(best_in_windows(cells(anywhere, streamed, groups, strips), positives, True, scale), "positives")

    hundredth = lambda value: F.expr(f"({value} - pmod({value}, 100L)) div 100L")
    windows = near.groupBy(F.col("anchor_id").alias("id")).agg(
        F.sort_array(F.collect_list(F.struct("rank", (-hundredth(f"-{min_percent}L * score")).alias("low"), hundredth(f"{max_percent}L * score").alias("high")))).alias("windows")
    )
    close = anchors.join(windows, "id").select(*anchors.columns, F.col("windows.low").alias("lows"), F.col("windows.high").alias("highs"))
    hard = best_in_windows(cells(close, streamed, groups, strips), negatives, False, scale)
    positive = near.select("anchor_id", (F.col("rank") - 1).alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return hard.join(positive, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
