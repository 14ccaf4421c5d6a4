"""A quality classifier that learns from sites as well as from texts.

A logistic model gives each document the chance that it is junk or abusive, from
its words and from how it is written.  One text says little where the model is
unsure, but its neighbours say more: a site whose pages are mostly junk probably
serves another one.  So the documents' chances are summed up per host and per
section of a host, and each level's rate is shrunk towards the level above it,
the less the level holds, the more.  A document's verdict combines its own
evidence with the odds of its section.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelake.llm.hashing import mixed, runs, slice_hashes
from scorelake.llm.storage import stored

HASHED_WORDS = 1 << 20
#: Bytes of the word beginnings that count as features beside whole words.
STEMS = (3, 4, 5, 6, 7, 8)
#: A word or beginning that stands this often in a text is a feature of its own.
OFTEN = 3
_UPPER, _LOWER, _OTHER = 1, 2, 3
_CLASS = np.zeros(256, dtype=np.uint8)  # white space is 0
_CLASS[33:127] = _OTHER
_CLASS[48:58] = _LOWER
_CLASS[65:91], _CLASS[97:123], _CLASS[128:] = _UPPER, _LOWER, _LOWER


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text's distinct words and word beginnings, and five shares that describe its form.

    The shares are those of marks and of capitals among characters, of words
    without a letter or digit, of words that repeat the one before, and of distinct words.
    """
    data = np.frombuffer((text or "").encode(), dtype=np.uint8)
    kind = _CLASS[data]
    starts, ends = runs((kind == _LOWER) | (kind == _UPPER))
    lowered = np.where(kind == _UPPER, data | 32, data)
    words = slice_hashes(lowered, starts, ends)
    stems = slice_hashes(lowered, np.tile(starts, len(STEMS)), np.concatenate([np.minimum(starts + n, ends) for n in STEMS]))
    found, times = np.unique(np.concatenate([words, stems[np.concatenate([starts + n < ends for n in STEMS])]]), return_counts=True)
    buckets = (np.concatenate([found, mixed(found[times >= OFTEN])]) >> np.uint64(44)).astype(np.int32)
    seen, n = max(1, np.count_nonzero(kind)), max(1, len(words))
    tokens = runs(kind > 0)[0]
    wordless = max(0.0, 1 - len(np.unique(np.searchsorted(tokens, starts, side="right"))) / max(1, len(tokens)))
    form = [
        np.count_nonzero(kind == _OTHER) / seen, np.count_nonzero(kind == _UPPER) / seen, wordless,
        np.count_nonzero(words[1:] == words[:-1]) / n, len(np.unique(words)) / n,
    ]
    return buckets, np.array(form)


@dataclass
class TextModel:
    """Weights of a logistic model: per word bucket, per step of each form share, and a constant."""

    words: np.ndarray
    form: np.ndarray
    constant: float

    def log_odds(self, buckets: np.ndarray, form: np.ndarray) -> float:
        return float(self.words[buckets].sum() + self.form[_steps(form)].sum() + self.constant)


_STEPS = np.array([0.01, 0.02, 0.04, 0.06, 0.08, 0.1, 0.15, 0.2, 0.3, 0.4, 0.6, 0.8])


def _steps(form: np.ndarray) -> np.ndarray:
    """Each share as one of a few steps, so that weights need not be linear in it."""
    return np.searchsorted(_STEPS, form) + np.arange(len(form)) * (len(_STEPS) + 1)


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, min_docs: int = 8, rounds: int = 300) -> TextModel:
    """Fit by gradient steps on the words that stand in ``min_docs`` labelled texts or more
    and are at least twice as frequent on one side as overall."""
    n = len(rows)
    owner = np.repeat(np.arange(n, dtype=np.int32), [len(b) for b, _ in rows])
    bucket = np.concatenate([b for b, _ in rows]) if n else np.zeros(0, dtype=np.int32)
    present = np.bincount(bucket, minlength=HASHED_WORDS)
    bad = np.bincount(bucket, labels[owner], HASHED_WORDS)
    rate = labels.mean() if n else 0.0
    telling = (present >= min_docs) & ((bad + rate) / (present + 1) >= min(0.9, 2 * rate + 0.2))
    chosen = np.flatnonzero(telling)
    used = telling[bucket]
    owner, bucket = owner[used], np.searchsorted(chosen, bucket[used])
    form = np.array([_steps(f) for _, f in rows], dtype=np.int64).reshape(n, 5)
    words, steps = np.zeros(len(chosen)), np.zeros((len(_STEPS) + 1) * 5)
    constant = 0.0 if n else -10.0  # without labels nothing is known to be bad
    sums = [np.zeros_like(words), np.zeros_like(steps), 0.0]
    for _ in range(rounds if n else 0):
        score = np.bincount(owner, words[bucket], n) + steps[form].sum(axis=1) + constant
        error = labels - 1 / (1 + np.exp(-np.clip(score, -30, 30)))
        slopes = [
            np.bincount(bucket, error[owner], len(words)) - 0.003 * words,
            np.bincount(form.ravel(), np.repeat(error, form.shape[1]), len(steps)) - 0.003 * steps,
            error.sum(),
        ]
        sums = [s + g * g for s, g in zip(sums, slopes, strict=True)]
        words, steps, constant = (w + g / np.sqrt(s + 1e-9) for w, g, s in zip((words, steps, constant), slopes, sums, strict=True))
    weights = np.zeros(HASHED_WORDS, dtype=np.float32)
    weights[chosen] = words
    return TextModel(weights, steps, float(constant))


def learn(docs: DataFrame, labels: DataFrame, is_bad: Column, max_labels: int, id_col: str, text_col: str) -> TextModel:
    """Fit the text model on at most about ``max_labels`` labelled documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("bad"), pa.array([b.tobytes() for b, _ in found], pa.binary()), pa.array([f.tobytes() for _, f in found], pa.binary())],
                ["bad", "words", "form"],
            )

    known = labels.select(F.col(id_col).alias("label_id"), is_bad.alias("bad")).filter("bad IS NOT NULL AND label_id IS NOT NULL")
    share = max_labels / max(1, known.count())
    known = known.filter(F.pmod(F.xxhash64("label_id"), F.lit(1_000_000)) < share * 1_000_000)
    texts = docs.select(F.col(id_col).alias("label_id"), F.col(text_col).cast("string").alias("text"))
    rows = texts.join(known, "label_id").select(F.col("bad").cast("double").alias("bad"), "text").mapInArrow(run, "bad double, words binary, form binary").distinct()
    table = rows.toArrow()
    sample = [(np.frombuffer(w, dtype=np.int32), np.frombuffer(f)) for w, f in zip(table["words"].to_pylist(), table["form"].to_pylist(), strict=True)]
    return fit(sample, table["bad"].to_numpy())


def classify(
    docs: DataFrame,
    labels: DataFrame,
    is_bad: Column | None = None,
    host: Column | None = None,
    section: Column | None = None,
    max_labels: int = 8_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``id, text_key, text_score, site_rate, score, kept`` for every row of ``docs``.

    ``score`` is the chance that a document is to be rejected, ``kept`` says that it is
    below one half.  ``labels`` has ``id_col`` and what ``is_bad`` reads (by default
    ``quality`` 0 or ``toxic`` 1); at most about ``max_labels`` of them are used.
    ``host`` and ``section`` name a document's site (by default ``source`` and,
    within it, ``lang``); nulls form a site of their own.  Without labels every
    score is close to 0 and all is kept.  An empty or null text is judged by
    its form alone.  Rows that repeat an id are judged each for themselves.
    """
    is_bad = (F.col("quality") == 0) | (F.col("toxic") == 1) if is_bad is None else is_bad
    host, section = F.col("source") if host is None else host, F.col("lang") if section is None else section
    model = learn(docs, labels, is_bad, max_labels, id_col, text_col)
    # Broadcast values are pickled by reference, so executors get plain arrays and no class of this package.
    shared = docs.sparkSession.sparkContext.broadcast((model.words, model.form, model.constant))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = TextModel(*shared.value)
        for batch in batches:
            odds = [model.log_odds(*features(t.as_py())) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "text_key", "site")), pa.array(odds, pa.float64())], ["id", "text_key", "site", "odds"])

    text = F.col(text_col).cast("string")
    site = F.to_json(F.array(host.cast("string"), section.cast("string")))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text).alias("text_key"), site.alias("site"), text.alias("text"))
    judged = stored(rows.mapInArrow(run, "id long, text_key long, site string, odds double"), "text-scores")
    chance = lambda odds: 1 / (1 + F.exp(-odds))
    scored = judged.withColumn("text_score", chance(F.col("odds")))
    sections = site_rates(scored)
    odds = F.col("odds") + F.log(F.col("site_rate") / (1 - F.col("site_rate"))) - F.log(F.col("overall") / (1 - F.col("overall")))
    return (
        scored.join(sections, "site").withColumn("score", chance(odds))
        .select("id", "text_key", "text_score", "site_rate", "score", (F.col("score") < 0.5).alias("kept"))
    )


def site_rates(scored: DataFrame) -> DataFrame:
    """``site, site_rate, overall``: each section's rate of bad documents.

    ``scored`` has ``site`` (a JSON list of host and section) and ``text_score``.  A
    host's rate is the mean of its documents and of ``strength`` imagined ones at
    the overall rate; a section's the same with its host's rate.  The strength
    comes from how much hosts differ beyond what their sizes explain: where they
    do not, it is large and all sites have the overall rate.
    """
    host = F.get_json_object("site", "$[0]")
    sections = stored(scored.groupBy("site").agg(F.count("*").alias("n"), F.sum("text_score").alias("bad")).withColumn("host", F.coalesce(host, F.lit(""))), "sections")
    hosts = sections.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("bad").alias("host_bad"))
    n, bad, squares, n_hosts, rates = hosts.agg(
        F.sum("host_n"), F.sum("host_bad"), F.sum(F.col("host_n").cast("double") ** 2), F.count("*"), F.sum(F.col("host_bad") ** 2 / F.col("host_n"))
    ).first()
    overall = min(0.99, max(0.01, (bad or 0) / (n or 1)))
    spread = (rates or 0) - (bad or 0) ** 2 / (n or 1) - (n_hosts - 1) * overall * (1 - overall)
    between = max(1e-6, spread / max(1.0, (n or 1) - (squares or 0) / (n or 1)))
    strength = F.lit(max(10.0, overall * (1 - overall) / between - 1))
    host_rate = (F.col("host_bad") + strength * overall) / (F.col("host_n") + strength)
    return sections.join(hosts, "host").select(
        "site", ((F.col("bad") + strength * host_rate) / (F.col("n") + strength)).alias("site_rate"), F.lit(overall).alias("overall")
    )
