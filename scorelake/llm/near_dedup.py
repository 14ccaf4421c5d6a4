"""Near-duplicate documents by MinHash bands and odd sketches.

A document is its set of word shingles.  Its MinHash samples serve twice: groups
of them are bucket keys (bands) that bring similar documents together, and
all of them are folded into an odd sketch, a bitmap that holds the parity of
the samples falling on each bit.  The bits in which two sketches differ tell how
many samples differ, which estimates high similarities closely in 64
bytes.  What passes is confirmed on the full shingle sets.

Groups of copies are joined without listing their pairs: equal sets first, then
each document with the smallest id it shares a band with, and last whatever
pairs still lie between different groups.  A pair is left out only if
both documents are already in one group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelake.llm.buckets import Group, compare_in_buckets
from scorelake.llm.components import connected_components
from scorelake.llm.hashing import mixed, shingle_set
from scorelake.llm.storage import stored

#: Documents at similarity 0.75 share one of 32 bands of 5 samples with probability 0.9998.
BANDS, BAND_SAMPLES = 32, 5
SAMPLES = BANDS * BAND_SAMPLES
SKETCH_BITS = 512
#: Up to so many ids (8 bytes each) are sent to the executors to look texts up.
_BROADCAST_IDS = 2_000_000

_RANDOM = np.random.default_rng(7)
_SALTS = _RANDOM.integers(0, 2**32, (SAMPLES, 1), dtype=np.uint32)
_FACTORS = _RANDOM.integers(0, 2**31, (SAMPLES, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_PLACES = np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32)


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """The smallest of the shingles' hashes under each of the hash functions."""
    low = np.full(SAMPLES, 2**32 - 1, dtype=np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(short), 1024):
        np.minimum(low, ((short[None, start : start + 1024] ^ _SALTS) * _FACTORS).min(axis=1), out=low)
    return low


def band_keys(low: np.ndarray) -> np.ndarray:
    """One 64-bit bucket key per band."""
    return np.bitwise_xor.reduce(mixed(_PLACES + low).reshape(BANDS, BAND_SAMPLES), axis=1).view(np.int64)


def odd_sketch(low: np.ndarray) -> np.ndarray:
    """The parity of the samples that fall on each bit, as 64-bit words."""
    bits = mixed(_PLACES + low + np.uint64(1)) % np.uint64(SKETCH_BITS)
    return np.packbits(np.bincount(bits.astype(np.int64), minlength=SKETCH_BITS) % 2 == 1).view(np.int64)


def most_differing_bits(similarity: float) -> int:
    """Bits in which two sketches are expected to differ at this similarity."""
    return math.floor(SKETCH_BITS / 2 * (1 - math.exp(-4 * SAMPLES * (1 - similarity) / SKETCH_BITS)))


def signatures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5) -> DataFrame:
    """``id, n_shingles, set_key, bands, sketch`` per row; the last three are null for an empty set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, bands, sketches = [], [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), width)
                sizes.append(len(shingles))
                if len(shingles) == 0:
                    keys.append(None), bands.append(None), sketches.append(None)
                    continue
                low = min_hashes(shingles)
                total = np.array([shingles.sum(), mixed(shingles ^ np.uint64(len(shingles))).sum()])
                keys.append(total.tobytes()), bands.append(band_keys(low)), sketches.append(odd_sketch(low))
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(bands, longs), pa.array(sketches, longs)],
                ["id", "n_shingles", "set_key", "bands", "sketch"],
            )

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "id long, n_shingles long, set_key binary, bands array<long>, sketch array<long>")


def _shingle_sets(docs: DataFrame, ids: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """``id, shingles`` of the documents listed in ``ids``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), width).view(np.int64) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    ids = stored(ids, "wanted-ids")
    if ids.count() <= _BROADCAST_IDS:  # beyond it, the texts are shuffled
        ids = F.broadcast(ids)
    return rows.join(ids, "id", "left_semi").mapInArrow(run, "id long, shingles array<long>")


def _differing_bits(a: str, b: str) -> Column:
    total = F.lit(0)
    for i in range(SKETCH_BITS // 64):
        total = total + F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i]))
    return total


def _near_pairs(group: Group, left: np.ndarray, right: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs in different groups whose sketches differ in at most ``limit`` bits, the closest first."""
    words = np.stack(group["sketch"]).view(np.uint64)
    apart = np.zeros((len(left), len(right)), dtype=np.uint16)
    for i in range(words.shape[1]):
        apart += np.bitwise_count(words[left, i][:, None] ^ words[right, i][None, :])
    label = group["group_id"]
    a, b = np.nonzero((apart <= limit) & (label[left][:, None] != label[right][None, :]))
    if left is right:
        a, b = a[a < b], b[a < b]
    order = np.argsort(apart[a, b], kind="stable")
    return left[a[order]], right[b[order]]


def _rows_with_open_pairs(placed: DataFrame, limit: int) -> DataFrame:
    """``id, bucket`` of documents that share a band with a similar one of another group.

    A pair counts only in the first band it shares.
    """
    rows = placed.select("id", "group_id", F.posexplode("bands").alias("band_no", "bucket"))
    open_buckets = (
        rows.groupBy("bucket").agg(F.min("group_id").alias("low"), F.max("group_id").alias("high"))
        .filter("low != high").select("bucket")
    )

    def compare(group: Group, left: np.ndarray, right: np.ndarray) -> pa.RecordBatch | None:
        a, b = _near_pairs(group, left, right, limit)
        bands, band = np.stack(group["bands"]), int(group["band_no"][0])
        for earlier in range(band if len(a) else 0):
            new = bands[a, earlier] != bands[b, earlier]
            a, b = a[new], b[new]
        met = np.unique(np.append(a, b))
        return pa.RecordBatch.from_arrays([pa.array(group["id"][met]), pa.array(bands[met, band])], ["id", "bucket"]) if len(met) else None

    rows = rows.join(open_buckets, "bucket", "left_semi").join(placed.select("id", "bands", "sketch"), "id")
    return compare_in_buckets(rows, compare, "id long, bucket long").distinct()


def _links_between_groups(rows: DataFrame, limit: int, min_percent: int) -> DataFrame:
    """Confirmed links ``a, b`` between groups, enough to join all that belong together.

    Similar documents are held against each other on their full shingle sets,
    except where links found just before already join them.
    """

    def compare(group: Group, left: np.ndarray, right: np.ndarray) -> pa.RecordBatch | None:
        sets, found = group["shingles"], []
        parent = np.unique(group["group_id"], return_inverse=True)[1].tolist()
        top = list(range(len(parent)))

        def root(x: int) -> int:
            while top[x] != x:
                top[x] = x = top[top[x]]
            return x

        for a, b in zip(*(x.tolist() for x in _near_pairs(group, left, right, limit)), strict=True):
            one, other = root(parent[a]), root(parent[b])
            if one != other:
                common = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                if 100 * common >= min_percent * (len(sets[a]) + len(sets[b]) - common):
                    top[one] = other
                    found.append((group["id"][a], group["id"][b]))
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], ["a", "b"]) if found else None

    return compare_in_buckets(rows, compare, "a long, b long", block_rows=256)


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 5,
    min_percent: int = 75,
) -> DataFrame:
    """``id, n_shingles, component_id, kept`` for every row of ``docs``.

    Documents whose shingle sets have ``100 * common >= min_percent * union``
    are linked; ``component_id`` is the smallest id reachable, and the document
    that carries it is ``kept``.  A null or wordless text links with nothing.
    A row without an id has a null ``component_id`` and is kept.  Rows that share
    an id count as one document that has the links of each.  Other
    columns are ignored.
    """
    signed = stored(signatures(docs, id_col, text_col, width), "signatures")
    able = signed.filter("n_shingles > 0 AND id IS NOT NULL")
    first = stored(able.groupBy("set_key").agg(F.min("id").alias("first_id"), F.count("*").alias("n")), "equal-sets")
    copies = able.select("id", "set_key").join(first.filter("n > 1"), "set_key").filter("id != first_id").select(F.col("first_id").alias("a"), F.col("id").alias("b"))
    single = stored(
        able.join(first, [able["set_key"] == first["set_key"], able["id"] == first["first_id"]], "left_semi")
        .dropDuplicates(["set_key"]).select("id", "bands", "sketch"),
        "distinct-sets",
    )
    bands = single.select("id", F.explode("bands").alias("bucket"))
    leads = bands.groupBy("bucket").agg(F.min("id").alias("lead"), F.count("*").alias("n")).filter("n > 1")
    met = stored(bands.join(leads, "bucket").filter("id != lead").select("id", "lead").distinct(), "shared-bands")

    def confirmed(pairs: DataFrame) -> DataFrame:
        ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        sets = stored(_shingle_sets(docs, ids, id_col, text_col, width), "shingle-sets")
        one, other = sets.toDF("a", "set_a"), sets.toDF("b", "set_b")
        common = F.size(F.array_intersect("set_a", "set_b"))
        return stored(
            pairs.join(one, "a").join(other, "b")
            .filter(100 * common >= min_percent * (F.size("set_a") + F.size("set_b") - common))
            .select("a", "b"),
            "confirmed",
        )

    sketches = single.select("id", "sketch")
    near = (
        met.join(sketches, "id").join(sketches.toDF("lead", "lead_sketch"), "lead")
        .filter(_differing_bits("sketch", "lead_sketch") <= most_differing_bits(min_percent / 100))
        .groupBy("id").agg(F.min("lead").alias("lead"))
    )
    links = confirmed(stored(near.select(F.col("lead").alias("a"), F.col("id").alias("b")), "star-pairs"))

    groups = connected_components(links)
    placed = stored(single.join(groups, "id", "left").select("id", "bands", "sketch", F.coalesce("component", "id").alias("group_id")), "placed")
    # Four standard deviations of the sampled similarity below the threshold.
    share = min_percent / 100
    limit = most_differing_bits(max(0.0, share - 4 * math.sqrt(share * (1 - share) / SAMPLES)))
    open_rows = stored(_rows_with_open_pairs(placed, limit), "open-rows")
    sets = _shingle_sets(docs, open_rows.select("id").distinct(), id_col, text_col, width)
    rows = open_rows.join(sets, "id").join(placed.select("id", "sketch", "group_id"), "id")
    between = stored(_links_between_groups(rows, limit, min_percent), "open-links")
    links = links.unionByName(between)
    components = connected_components(copies.unionByName(links))
    component = F.coalesce("component", "id")
    return signed.join(components, "id", "left").select(
        "id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept")
    )
