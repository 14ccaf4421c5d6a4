"""Packing documents into sequences of a fixed number of tokens.

Documents are cut into pieces only where they are longer than a sequence.  How
pieces share sequences depends on nothing but how many there are of each length,
so the plan is made from that histogram: at most one number per length, whatever
the corpus.  For the longest piece left, the plan looks up its exact complement
among single lengths, sums of two and sums of three, and uses the combination as
often as the counts allow; where none fills the gap, the largest pieces that fit
go in.  Spark then hands out the planned places by a piece's rank among those of
its length.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from scorelake.llm.storage import stored

#: The tokenizer's own split into words, digits and other marks, for lower-cased Latin-1 text.
_LETTER, _DIGIT = "a-zªµºß-öø-ÿ", "0-9²³¹¼-¾"
_MARKS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTER}]+|[{_DIGIT}]|[^ \t-\r\x85\xa0{_LETTER}{_DIGIT}]+")
_CACHED_WORDS = 600_000
_ENCODED_TOGETHER = 50


class CachedTokenizer:
    """Token ids of whole texts, with the ids of each word kept for the next text.

    Texts in Latin-1 are split here as the tokenizer would split them, first at
    white space, and the words not met before further; any other text, and
    one that could hold a special token, goes to the tokenizer whole.
    """

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        vocabulary = self._tokenizer.get_vocab()
        self._last_of_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._last_of_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._words: dict[str, bytes] = {}
        self._marks: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        split = [text.lower().split() if _is_plain(text) else None for text in texts]
        self._learn({word for words in split if words for word in words})
        return [
            np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")
            if words is None
            else np.frombuffer(b"".join(map(self._words.__getitem__, words)), dtype="<u4")
            for text, words in zip(texts, split, strict=True)
        ]

    def _learn(self, words: set[str]) -> None:
        if len(self._words) > _CACHED_WORDS:
            self._words.clear()
        if len(self._marks) > _CACHED_WORDS:
            self._marks.clear()
        new = {word: _MARKS.findall(word) for word in words if word not in self._words}
        marks = list({mark for found in new.values() for mark in found if mark not in self._marks})
        groups = [marks[i : i + _ENCODED_TOGETHER] for i in range(0, len(marks), _ENCODED_TOGETHER)]
        encoded = self._tokenizer.encode_batch_fast([" ".join(g) for g in groups], add_special_tokens=False)
        for group, together in zip(groups, encoded, strict=True):
            ids = np.array(together.ids, dtype="<u4").tobytes()
            ends = (4 * np.flatnonzero(self._last_of_word[together.ids]) + 4).tolist()
            self._marks.update(zip(group, (ids[a:b] for a, b in zip([0, *ends], ends)), strict=True))
        for word, found in new.items():
            self._words[word] = b"".join([self._marks[mark] for mark in found])


def _is_plain(text: str) -> bool:
    """Whether the text is Latin-1 and free of special tokens and of controls that only Python takes for space."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return not any(mark in text for mark in ("<|", "\x1c", "\x1d", "\x1e", "\x1f"))


_tokenizers: dict[str, CachedTokenizer] = {}


def cut_documents(docs: DataFrame, tokenizer_file: str, length: int, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """``id, row, piece, start, length, ids_crc32``: each document's tokens and the end id, in pieces of at most ``length``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if tokenizer_file not in _tokenizers:
            _tokenizers[tokenizer_file] = CachedTokenizer(tokenizer_file)
        tokenizer = _tokenizers[tokenizer_file]
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch, found = whole.slice(at, 500), []
                for row, ids in enumerate(tokenizer.encode([t or "" for t in batch.column("text").to_pylist()])):
                    ids = np.append(ids, np.array([end_id], dtype="<u4"))
                    for piece, start in enumerate(range(0, len(ids), length)):
                        part = ids[start : start + length]
                        found.append((row, piece, start, len(part), zlib.crc32(part.tobytes())))
                row, piece, start, size, crc = np.array(found, dtype=np.int64).reshape(-1, 5).T
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(size), pa.array(crc)],
                    ["id", "piece", "start", "length", "ids_crc32"],
                )

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "id long, piece int, start long, length long, ids_crc32 long")


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Combinations of lengths, each with how many sequences it fills, for all pieces."""
    left = np.zeros(capacity + 1, dtype=np.int64)
    for size, n in counts.items():
        left[size] = n
    plan = []
    while left.any():
        longest = int(np.flatnonzero(left)[-1])
        left[longest] -= 1
        gap = capacity - longest
        parts = _exact_parts(left, gap)
        if parts is None:
            parts = []
            while (fits := np.flatnonzero(left[: gap + 1])).size:
                parts.append(int(fits[-1]))
                gap -= parts[-1]
                left[parts[-1]] -= 1
            np.add.at(left, parts, 1)
        left[longest] += 1
        sizes, needed = np.unique([longest, *parts], return_counts=True)
        times = int((left[sizes] // needed).min())
        left[sizes] -= times * needed
        plan.append(([longest, *parts], times))
    return plan


def _exact_parts(left: np.ndarray, gap: int) -> list[int] | None:
    """One, two or three available lengths that fill the gap exactly, the longest first."""
    if gap == 0:
        return []
    if left[gap]:
        return [gap]
    have = np.flatnonzero(left[:gap])

    def pair(total: int, spare: np.ndarray) -> list[int] | None:
        long = have[(have * 2 >= total) & (have < total)]
        short = total - long
        good = long[(spare[long] > 0) & (spare[short] > (long == short))]
        return [int(good[-1]), int(total - good[-1])] if good.size else None

    if found := pair(gap, left):
        return found
    for size in have[::-1].tolist():
        if size * 3 < gap:
            break
        left[size] -= 1
        found = pair(gap - size, left)
        left[size] += 1
        if found:
            return [size, *found]
    return None


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    length: int = 2048,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``id, piece, start, length, ids_crc32, sequence_id, offset`` for every piece.

    Every row of ``docs`` is a document, repeated ones too; a null text is
    empty and yields its end id alone.  Only documents of more than ``length``
    tokens are cut, every ``length`` tokens.
    """
    pieces = stored(cut_documents(docs, tokenizer_file, length, end_id, id_col, text_col), "pieces")
    slices = 64
    pieces = pieces.withColumn("slice", F.pmod(F.xxhash64("id", "piece"), F.lit(slices)))
    earlier = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    cells = stored(
        pieces.groupBy("length", "slice").agg(F.count("*").alias("n"))
        .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))),
        "piece-counts",
    )
    counts = {r["length"]: r["n"] for r in cells.groupBy("length").agg(F.sum("n").alias("n")).collect()}

    handed = dict.fromkeys(counts, 0)
    places, n_sequences = [], 0
    for parts, times in plan_sequences(counts, length):
        offset = 0
        for size in parts:
            places.append((size, handed[size], handed[size] + times, n_sequences - handed[size], offset))
            handed[size] += times
            offset += size
        n_sequences += times
    plan = (
        docs.sparkSession.createDataFrame(places, "length long, from_rank long, to_rank long, shift long, offset long")
        .groupBy("length").agg(F.sort_array(F.collect_list(F.struct("from_rank", "to_rank", "shift", "offset"))).alias("places"))
    )
    rank = F.col("before") + F.row_number().over(Window.partitionBy("length", "slice").orderBy("id", "piece", "ids_crc32")) - 1
    return (
        pieces.join(cells.drop("n"), ["length", "slice"]).withColumn("rank", rank)
        .join(F.broadcast(plan), "length")  # at most one row per length
        .withColumn("place", F.element_at(F.filter("places", lambda p: F.col("rank") < p["to_rank"]), 1))
        .select("id", "piece", "start", "length", "ids_crc32", (F.col("rank") + F.col("place.shift")).alias("sequence_id"), F.col("place.offset").alias("offset"))
    )
