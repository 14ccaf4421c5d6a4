"""Dropping lines that repeat across documents.

Every line becomes a small row: the hash of its key, its document and its
position.  The rows are range-partitioned and sorted by hash, then document, then
position, so each partition streams past its lines in order and counts, per hash,
the lines that are their document's first with that key.  A line that stands
in a third of all documents is dealt over as many partitions as it fills,
because document and position are part of the range.  Texts are never moved:
the result is one compressed bitmap of kept lines per document, and
``apply_keep_bitmaps`` turns texts and bitmaps into cleaned texts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from scorelake.llm.hashing import runs, slice_hashes
from scorelake.llm.storage import stored

_SPACES = b" \t\n\v\f\r"
_NEWLINE = 10


def line_keys(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each line's key, and whether the key is non-empty.

    A key is the line without ASCII white space at its ends, A-Z lower-cased.
    """
    data = np.frombuffer((text or "").encode().lower(), dtype=np.uint8)
    ends = np.append(np.flatnonzero(data == _NEWLINE), len(data))
    starts = np.append(0, ends[:-1] + 1)
    solid = np.ones(len(data), dtype=bool)
    solid[np.isin(data, np.frombuffer(_SPACES, dtype=np.uint8))] = False
    first, last = runs(solid)
    # The first run of solid bytes at or after each start, and the last one before each end.
    a, b = np.searchsorted(first, starts), np.searchsorted(last, ends, side="right") - 1
    filled = a <= b
    keys = np.zeros(len(starts), dtype=np.uint64)
    keys[filled] = slice_hashes(data, first[a[filled]], last[b[filled]])
    return keys, filled


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``line, id, text_key, position, first`` of every line with a non-empty key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines, rows, positions, firsts = [], [], [], []
            for row, text in enumerate(batch.column("text")):
                keys, filled = line_keys(text.as_py())
                at = np.flatnonzero(filled)
                first = np.zeros(len(at), dtype=bool)
                first[np.unique(keys[at], return_index=True)[1]] = True
                lines.append(keys[at]), rows.append(np.full(len(at), row)), positions.append(at), firsts.append(first)
            if rows:
                row = pa.array(np.concatenate(rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(lines).view(np.int64)), batch.column("id").take(row), batch.column("text_key").take(row),
                     pa.array(np.concatenate(positions).astype(np.int32)), pa.array(np.concatenate(firsts))],
                    ["line", "id", "text_key", "position", "first"],
                )

    return _keyed(docs, id_col, text_col).mapInArrow(run, "line long, id long, text_key long, position int, first boolean")


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.col(text_col).cast("string")
    return docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text).alias("text_key"), text.alias("text"))


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream over sorted lines: per run of one line, the documents that it is new to."""
    for batch in batches:
        line, first = batch.column("line").to_numpy(), batch.column("first").to_numpy(zero_copy_only=False)
        if len(line):
            starts = np.append(0, np.flatnonzero(line[1:] != line[:-1]) + 1)
            counts = np.add.reduceat(first.astype(np.int64), starts)
            yield pa.RecordBatch.from_arrays([pa.array(line[starts]), pa.array(counts)], ["line", "n_docs"])


def repeated_line_bitmaps(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_docs: int = 10
) -> DataFrame:
    """``id, text_key, n_dropped, dropped`` for documents that lose lines.

    Lines whose key is found in at least ``min_docs`` documents go, in every
    document.  Every row is a document, repeated rows too; a line that repeats
    within one document counts once.  Lines without a key always stay.
    ``dropped`` is a compressed bitmap over the document's lines; ``text_key`` is the
    hash of its text, which tells rows apart that share an id.
    """
    lines = stored(_lines(docs, id_col, text_col), "lines")
    order = ["line", "id", "text_key", "position"]
    partial = lines.repartitionByRange(*order).sortWithinPartitions(*order).select("line", "first").mapInArrow(_count_documents, "line long, n_docs long")
    common = stored(partial.groupBy("line").agg(F.sum("n_docs").alias("n_docs")).filter(F.col("n_docs") >= min_docs).select("line"), "common-lines")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            maps = []
            for positions in batch.column("positions"):
                at = positions.values.to_numpy()
                bits = np.zeros(int(at.max()) + 1, dtype=bool)
                bits[at] = True
                maps.append(zlib.compress(np.packbits(bits).tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("text_key"), batch.column("n_dropped"), pa.array(maps, pa.binary())],
                ["id", "text_key", "n_dropped", "dropped"],
            )

    return (
        lines.join(common, "line", "left_semi")
        .groupBy("id", "text_key").agg(F.collect_set("position").alias("positions"))
        .select("id", "text_key", F.size("positions").cast("long").alias("n_dropped"), "positions")
        .mapInArrow(packed, "id long, text_key long, n_dropped long, dropped binary")
    )


def without_dropped_lines(text: str | None, dropped: bytes | None) -> str | None:
    """The text's other lines, joined by newlines; a text that loses nothing is returned as it is."""
    if dropped is None or text is None:
        return text
    gone = np.unpackbits(np.frombuffer(zlib.decompress(dropped), dtype=np.uint8))
    return "\n".join(line for i, line in enumerate(text.split("\n")) if i >= len(gone) or not gone[i])


@F.pandas_udf(StringType())
def _cleaned(text: pd.Series, dropped: pd.Series) -> pd.Series:
    return pd.Series([without_dropped_lines(t, d) for t, d in zip(text, dropped, strict=True)], dtype=object)


def apply_keep_bitmaps(
    docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id", text_col: str = "text", count_col: str | None = None
) -> DataFrame:
    """``docs`` with the dropped lines taken out of its text; all columns and rows stay.

    ``count_col`` names a further column for the number of lines dropped.
    """
    found = bitmaps.select(F.struct("id", "text_key").alias("key"), "dropped", "n_dropped").alias("found")
    text = F.col(f"rows.`{text_col}`")
    key = F.struct(F.col(f"rows.`{id_col}`").cast("long").alias("id"), F.xxhash64(text.cast("string")).alias("text_key"))
    columns = [_cleaned(text, F.col("found.dropped")).alias(c) if c == text_col else F.col(f"rows.`{c}`") for c in docs.columns]
    if count_col:
        columns.append(F.coalesce("found.n_dropped", F.lit(0)).cast("long").alias(count_col))
    return docs.alias("rows").join(found, key == F.col("found.key"), "left").select(*columns)
