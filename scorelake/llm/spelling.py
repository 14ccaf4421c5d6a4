"""Spelling variants: words one edit apart, and the form each probably stands for.

Two words are one insertion, deletion or replacement apart when the length of
their common prefix plus that of their common suffix reaches the longer length
minus one.  The edit falls into one third of the shorter word, so only words that
share what stands before and after such a third are compared: each group is tiled
into pairs of blocks, and the code points of a tile form a dense matrix, padded to
one width.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.llm.storage import stored

#: A word is a run of Latin letters: ASCII and the Latin-1 range from À to ÿ.
WORD = "[A-Za-zÀ-ÿ]+"
LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)

Rows = dict[str, np.ndarray]


def lower(word: str) -> str:
    """``word`` with only A-Z in lower case."""
    return word.lower() if word.isascii() else word.translate(LOWER)


def word_counts(docs: DataFrame, text_col: str = "text", most_held: int = 1_000_000) -> DataFrame:
    """``word, n``: the words of all texts, only A-Z lower-cased, and how often they stand there.

    A task adds up its texts and passes counts on once it holds ``most_held`` words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word, counts = re.compile(WORD), Counter()
        for batch in chain(batches, [None]):
            for text in batch.column(0) if batch is not None else []:
                text = text.as_py() or ""
                counts.update(word.findall(text) if len(text) < 1_000_000 else (m[0] for m in word.finditer(text)))
                if len(counts) >= most_held:
                    yield as_rows(counts)
                    counts = Counter()
        yield as_rows(counts)

    def as_rows(counts: Counter) -> pa.RecordBatch:
        columns = [pa.array(map(lower, counts), pa.string()), pa.array(counts.values(), pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["word", "n"])

    texts = docs.select(F.col(f"`{text_col}`").cast("string"))
    return texts.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def code_points(words: np.ndarray, lengths: np.ndarray, from_end: bool) -> np.ndarray:
    """One column of code points for each word, from its start or from its end, padded to the longest."""
    place = np.arange(lengths.max())
    codes = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
    out = np.zeros((len(words), len(place)), dtype=np.uint8 if codes.max() < 256 else np.uint32)
    out[place >= len(place) - lengths[:, None] if from_end else place < lengths[:, None]] = codes
    return np.ascontiguousarray(out[:, ::-1].T if from_end else out.T)


def common_lengths(codes: np.ndarray) -> np.ndarray:
    """For each pair of columns of ``codes``, the number of leading rows in which they agree."""
    together = np.ones((codes.shape[1], codes.shape[1]), dtype=bool)
    total = np.zeros(together.shape, dtype=np.uint8 if len(codes) < 128 else np.int32)
    for row in codes:
        together &= row[:, None] == row
        total += together.view(np.uint8)
    return total


def compare_tile(rows: Rows) -> pa.RecordBatch | None:
    """Hold all words of a tile against each other; per word the near ones of its group and the best of them."""
    word, length, n, shorter, side = (rows[c] for c in ("word", "length", "n", "shorter", "side"))
    prefix, suffix = (common_lengths(code_points(word, length, from_end)) for from_end in (False, True))
    length, shorter, start = (values.astype(suffix.dtype) for values in (length, shorter, rows["start"]))
    near = prefix + suffix + 1 >= np.maximum(length[:, None], length)
    near &= np.minimum(length[:, None], length) == shorter[:, None]
    near &= (rows["tile"][:, None] == rows["tile"]) & ((side[:, None] != side) | (side == 0))
    # An edit that fits several thirds, as a doubled letter can, counts in the first of them.
    near &= (start[:, None] + suffix < shorter[:, None]) | (start == 0)
    np.fill_diagonal(near, False)
    a, b = np.nonzero(near)
    if len(a) == 0:
        return None
    alphabetic = np.empty(len(word), dtype=np.int64)
    alphabetic[np.argsort(word)] = np.arange(len(word))
    ranked = np.lexsort((alphabetic[b], -n[b], a))
    at, first, count = np.unique(a[ranked], return_index=True, return_counts=True)
    best = b[ranked][first]
    columns = [pa.array(word[at], pa.string()), pa.array(count), pa.array(n[best]), pa.array(word[best], pa.string())]
    return pa.RecordBatch.from_arrays(columns, ["word", "n_near", "most", "best"])


def tiles(batches: Iterator[pa.RecordBatch], tile_rows: int) -> Iterator[Rows]:
    """Sorted rows in tiles of whole groups and about ``tile_rows`` rows; groups of one row are left out."""
    rest: Rows = {}
    for batch in chain(batches, [None]):
        if batch is not None:
            now = {name: batch.column(i).to_numpy(zero_copy_only=False) for i, name in enumerate(batch.schema.names)}
            rest = {name: np.concatenate((rest[name], now[name])) for name in now} if rest else now
        if not rest or len(rest["tile"]) == 0:
            continue
        ends = np.flatnonzero(rest["tile"][1:] != rest["tile"][:-1]) + 1
        if batch is None:
            ends = np.append(ends, len(rest["tile"]))
        if len(ends) == 0:
            continue
        sizes = np.diff(ends, prepend=0)
        shared = np.repeat(sizes > 1, sizes)
        whole = {name: values[: ends[-1]][shared] for name, values in rest.items()}
        rest = {name: values[ends[-1] :] for name, values in rest.items()}
        ends, start = np.cumsum(sizes[sizes > 1]), 0
        while len(ends) and start < ends[-1]:
            end = int(ends[min(np.searchsorted(ends, start + tile_rows), len(ends) - 1)])
            yield {name: values[start:end] for name, values in whole.items()}
            start = end


def near_words(words: DataFrame, block_rows: int = 512, tile_rows: int = 128) -> DataFrame:
    """``word, n_near, most, best``: how many of ``words`` are one edit away, and the most frequent of them.

    ``words`` has distinct ``word`` and ``n``.  ``most`` is the best word's ``n``; ties
    go to the first in code-point order.  Words without a near word are left out.
    Groups of more than ``block_rows`` words are dealt into blocks, and each pair of
    blocks is a tile; small groups share a tile of about ``tile_rows``.
    """
    length, before, after = F.length("word"), F.expr("third * shorter div 3"), F.expr("shorter - (third + 1) * shorter div 3")
    around = (
        words.filter("word != ''")
        .select("word", "n", length.alias("length"), F.explode(F.array(length, length - 1)).alias("shorter"))
        .select("*", F.explode(F.array(*map(F.lit, range(3)))).alias("third"))
        .select("word", "n", "length", "shorter", before.cast("int").alias("start"), F.xxhash64(
            "shorter", "third", F.substring("word", F.lit(1), before.cast("int")), F.substring("word", (length - after + 1).cast("int"), after.cast("int"))
        ).alias("bucket"))
    )
    large = around.groupBy("bucket").agg(F.count("*").alias("n_rows")).filter(F.col("n_rows") > block_rows)
    blocks = F.coalesce(F.ceil(F.col("n_rows") / block_rows).cast("int"), F.lit(1))
    dealt = (
        around.join(large, "bucket", "left")
        .select("*", F.pmod(F.xxhash64("word"), blocks).cast("int").alias("block"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
        .select("word", "n", "length", "shorter", "start", (F.col("block") - F.col("other")).alias("side"),
                F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other")).alias("tile"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return filter(None, map(compare_tile, tiles(batches, tile_rows)))

    found = (
        dealt.repartition(int(words.sparkSession.conf.get("spark.sql.shuffle.partitions")), "tile").sortWithinPartitions("shorter", "tile")
        .mapInArrow(run, "word string, n_near long, most long, best string")
    )
    ranked = F.struct((-F.col("most")).alias("less"), F.col("best").alias("word"))
    best = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(ranked).alias("first"))
    return best.select("word", "n_near", (-F.col("first.less")).alias("most"), F.col("first.word").alias("best"))


def spelling_variants(
    docs: DataFrame, text_col: str = "text", min_length: int = 5, min_count: int = 3, times: int = 2
) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of the texts.

    Words are runs of Latin letters with A-Z lower-cased, of at least ``min_length``
    code points and ``min_count`` occurrences (``n``) in all texts.  ``n_near`` counts
    the words one edit away.  ``form`` is the most frequent of these (ties: first
    in code-point order) if it occurs at least ``times`` (2 or more) as often as
    the word, else null; ``form_n`` is its count.  ``root`` is the end of the chain of
    forms, or the word itself.

    Null and empty texts hold no words; repeated rows count again.  An empty table
    gives an empty result.  Other columns are ignored.
    """
    words = stored(word_counts(docs, text_col).filter((F.length("word") >= min_length) & (F.col("n") >= min_count)), "words")
    near = words.join(near_words(words), "word", "left")
    is_form = F.col("most") >= times * F.col("n")
    forms = stored(
        near.select("word", F.when(is_form, F.col("best")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("most")).alias("form_n")),
        "forms",
    )
    # Counts grow with each form, so a chain has at most as many links as the largest count has doublings.
    links = (words.agg(F.max("n")).first()[0] or 1).bit_length()
    steps = forms.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(links.bit_length()):
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        steps = stored(steps.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")
    return forms.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
