"""Document fingerprints by content-defined chunking.

A gear hash over the last 32 bytes decides where a text is cut, so an insertion
moves only the cuts around it.  Cuts are normalised: rare below the usual
chunk length, frequent above it.  The fingerprint is the set of chunk digests,
each with its chunk's length, and texts are compared by the share of length
that their common chunks hold.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.llm.hashing import slice_hashes

MIN_CHUNK, USUAL_CHUNK, MAX_CHUNK = 12, 32, 128
#: A cut has all of these high bits of the gear hash clear.
RARE_CUT, FREQUENT_CUT = np.uint32(0b111111 << 26), np.uint32(0b1111 << 28)
GEAR = np.random.default_rng(64).integers(0, 2**32, 256, dtype=np.uint32)
_BEFORE_ALL_IDS = -(2**63)


def chunk_ends(data: np.ndarray) -> list[int]:
    """Where the chunks of a text's bytes end."""
    gear = GEAR[data]
    for step in (1, 2, 4, 8, 16):  # sums over 2, 4, ... 32 bytes
        gear[step:] += gear[:-step] << np.uint32(step)
    rare = (np.flatnonzero((gear & RARE_CUT) == 0) + 1).tolist()
    frequent = (np.flatnonzero((gear & FREQUENT_CUT) == 0) + 1).tolist()
    ends, start, size = [], 0, len(data)
    while size - start > MIN_CHUNK:
        end = min(start + MAX_CHUNK, size)
        at = bisect_left(rare, start + MIN_CHUNK)
        if at < len(rare) and rare[at] < start + USUAL_CHUNK:
            end = rare[at]
        else:
            at = bisect_left(frequent, start + USUAL_CHUNK)
            if at < len(frequent):
                end = min(end, frequent[at])
        ends.append(end)
        start = end
    if start < size:
        ends.append(size)
    return ends


def chunk_set(text: str) -> np.ndarray:
    """Sorted distinct chunks: a 32-bit digest and, in the low byte, the length."""
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    ends = np.array(chunk_ends(data), dtype=np.int64)
    starts = np.append(0, ends[:-1])[: len(ends)]
    digests = slice_hashes(data, starts, ends) >> np.uint64(32)
    return np.unique(digests << np.uint64(8) | (ends - starts).astype(np.uint64))


def fingerprint(chunks: np.ndarray) -> str:
    """The chunk set as text: ten hexadecimal digits a chunk."""
    return chunks.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 3:].tobytes().hex()


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the length of ``a``'s chunks that ``b`` has too (two empty texts: 1)."""
    if len(a) == 0:
        return float(len(b) == 0)
    length = a & np.uint64(255)
    return float(length[np.isin(a, b, assume_unique=True)].sum() / length.sum())


def with_next(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The documents in id order, cut into one partition per range of ids.

    Columns ``place`` (the id, or a value before all ids for null), ``id``,
    ``text``, ``lead``.  After its own documents each partition has the first document of
    the next range with ``lead`` set (the last partition: of the first), so that
    every document can be read with its successor.  The driver holds one id
    per partition.
    """
    spark = docs.sparkSession
    place = F.coalesce(F.col(id_col).cast("long"), F.lit(_BEFORE_ALL_IDS))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / parts for i in range(1, parts)] or [0.5]
    cuts = docs.agg(F.percentile_approx(place, shares, 100 * parts)).first()[0]
    cuts = np.unique(np.array(cuts or [], dtype=np.int64))

    @F.pandas_udf("int")
    def part_of(places: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, places.to_numpy(), side="left"))

    rows = docs.select(place.alias("place"), F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    firsts = sorted(tuple(r) for r in rows.select("place").groupBy(part_of("place").alias("part")).agg(F.min("place").alias("place")).collect())
    before = [(place, firsts[i - 1][0]) for i, (_, place) in enumerate(firsts)]
    leads = rows.join(F.broadcast(spark.createDataFrame(before, "place long, part int")), "place")  # one row per partition
    own = rows.select("*", part_of("place").alias("part"), F.lit(False).alias("lead"))
    both = own.unionByName(leads.select("place", "id", "text", "part", F.lit(True).alias("lead")))
    return both.repartitionById(len(cuts) + 1, "part").sortWithinPartitions("lead", "place", F.xxhash64("text")).drop("part")


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of all texts, and how they hold against an edit and a neighbour.

    The edited text of a document has its second half replaced by as much of the
    next document's beginning, in order of id (after the last: the first).
    Columns ``id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``; the last two are the share of the document that the
    edited text and the next document contain.  A null text is empty.  Rows
    without an id come before all others; rows that share one follow in a fixed
    order.  Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple[int | None, str, np.ndarray] | None = None
        over = False
        for batch in batches:
            out = []
            for key, text, lead in zip(*(batch.column(c).to_pylist() for c in ("id", "text", "lead")), strict=True):
                if over:
                    continue
                chunks = chunk_set(text)
                if held is not None:
                    own_key, own_text, own = held
                    half = len(own_text) // 2
                    edited = own_text[: len(own_text) - half] + text[:half]
                    changed = chunk_set(edited)
                    out.append((
                        own_key, len(own_text), hashlib.sha256(edited.encode()).hexdigest(), fingerprint(own), fingerprint(changed),
                        containment(own, changed), containment(own, chunks),
                    ))
                held, over = (key, text, chunks), lead
            if out:
                columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    return with_next(docs, id_col, text_col).select("id", "text", "lead").mapInArrow(
        run,
        "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )
