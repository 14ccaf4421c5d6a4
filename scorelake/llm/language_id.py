"""Language identification, word by word, with a linear-chain conditional random field.

Every word votes through its affixes, its letter triples and, as a lexicon learned
from the training texts, itself; learned transitions between neighbouring words
settle words that several languages share.  Long words, and the unbroken lines of
scripts without spaces, are several links of the chain, so all their triples count.
Forward-backward gives each link's chances, so a text that switches language is
labelled part by part, and a document's language is the one that most of its
links' probability goes to.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from unicodedata import category

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelake.llm.hashing import mixed, runs, slice_hashes

UNKNOWN = "und"
FEATURE_BITS = 17
#: Words that one chain links; longer texts are several chains.
CHAIN = 64
_AFFIXES, _TRIPLES = (2, 3, 4), 6


def in_words() -> np.ndarray:
    """For every code point up to the last letter's plane, whether it is a letter or a mark on one."""
    return np.array([chr(c).isalpha() or category(chr(c))[0] == "M" for c in range(0x40000)])


def word_features(texts: list[str], letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text that each link belongs to, and its feature buckets, one row a link (0: none).

    A word of up to eight characters is one link; each further six characters are another.
    """
    parts = [t.lower() for t in texts]
    joined = " ".join(parts)
    begins = np.cumsum([0] + [len(p) + 1 for p in parts])[:-1]
    data = np.frombuffer(joined.encode("utf-8", "replace"), dtype=np.uint8)
    offsets = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    codes = np.frombuffer(joined.encode("utf-32-le", "replace"), dtype=np.uint32)
    begin, end = runs(letters[np.minimum(codes, len(letters) - 1)])
    links = np.maximum(1, -(-(end - begin - 2) // _TRIPLES))
    link = np.arange(links.sum()) - np.repeat(np.cumsum(links) - links, links)
    first, last = np.repeat(begin, links), np.repeat(end, links)
    is_last, at = link == np.repeat(links, links) - 1, first + _TRIPLES * link
    slices = [(first, last, link == 0)]
    slices += [(first, np.minimum(first + n, last), link == 0) for n in _AFFIXES]
    slices += [(np.maximum(last - n, first), last, is_last) for n in _AFFIXES]
    slices += [(np.minimum(at + i, last), np.minimum(at + i + 3, last), at + i + 3 <= last) for i in range(_TRIPLES)]
    starts, ends, given = (np.stack(x) for x in zip(*slices, strict=True))
    hashes = slice_hashes(data, offsets[starts.ravel()], offsets[ends.ravel()]).reshape(starts.shape)
    kinds = np.minimum(np.arange(len(slices)), 1 + 2 * len(_AFFIXES)).astype(np.uint64)[:, None]  # triples are of one kind
    buckets = (mixed(hashes + kinds) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)
    return np.searchsorted(begins, first, side="right") - 1, np.where(given, buckets, 0).T


def chains(owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """The chain of each word and its place there, for words sorted by text; and the number of chains."""
    if len(owner) == 0:
        return owner, owner, 0
    starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
    place = np.arange(len(owner)) - np.repeat(starts, np.diff(np.append(starts, len(owner))))
    place %= CHAIN
    chain = np.cumsum(place == 0) - 1
    return chain, place, int(chain[-1]) + 1


def forward_backward(scores: np.ndarray, filled: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's chances of each label, and the expected number of each transition.

    ``scores`` is chains x places x labels, ``filled`` marks the places with a word.
    """
    own = np.exp(scores - scores.max(axis=2, keepdims=True))
    step = np.exp(transitions - transitions.max())
    ahead, back = np.empty_like(own), np.ones_like(own)
    ahead[:, 0] = own[:, 0] / own[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, own.shape[1]):
        x = (ahead[:, t - 1] @ step) * own[:, t]
        ahead[:, t] = x / x.sum(axis=1, keepdims=True)
    for t in range(own.shape[1] - 2, -1, -1):
        x = (own[:, t + 1] * back[:, t + 1]) @ step.T
        back[:, t] = np.where(filled[:, t + 1, None], x / x.sum(axis=1, keepdims=True), 1)
    chances = ahead * back
    chances /= chances.sum(axis=2, keepdims=True)
    pairs = ahead[:, :-1, :, None] * step * (own * back)[:, 1:, None, :] if len(scores) else np.zeros((0, 1, *step.shape))
    pairs = pairs / np.maximum(pairs.sum(axis=(2, 3), keepdims=True), 1e-300)
    return chances, pairs[filled[:, 1:]].sum(axis=0) if len(scores) else np.zeros_like(step)


@dataclass
class LanguageModel:
    """A trained field: its labels, feature weights and transition weights."""

    labels: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    letters: np.ndarray = field(default_factory=in_words)

    def word_chances(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The text of each word and its chances of each label."""
        owner, buckets = word_features(texts, self.letters)
        chain, place, n = chains(owner)
        scores = np.zeros((n, CHAIN, len(self.labels)), dtype=np.float32)
        filled = np.zeros((n, CHAIN), dtype=bool)
        total = self.weights[buckets[:, 0]]
        for i in range(1, buckets.shape[1]):
            total = total + self.weights[buckets[:, i]]
        scores[chain, place], filled[chain, place] = total, True
        return owner, self._chances(scores, filled)[chain, place]

    def _chances(self, scores: np.ndarray, filled: np.ndarray) -> np.ndarray:
        """As ``forward_backward``, without the transitions that only training needs."""
        own = np.exp(scores - scores.max(axis=2, keepdims=True))
        step = np.exp(self.transitions - self.transitions.max()).astype(np.float32)
        ahead, back = own.copy(), np.ones_like(own[:, 0])
        for t in range(1, CHAIN):
            x = (ahead[:, t - 1] @ step) * own[:, t]
            ahead[:, t] = x / x.sum(axis=1, keepdims=True)
        for t in range(CHAIN - 2, -1, -1):
            x = (own[:, t + 1] * back) @ step.T
            back = np.where(filled[:, t + 1, None], x / x.sum(axis=1, keepdims=True), 1)
            ahead[:, t] *= back
        return ahead / ahead.sum(axis=2, keepdims=True)


def fit(texts: list[str], languages: list[str], rounds: int = 25, seed: int = 5) -> LanguageModel:
    """Train on texts of one known language each.

    A fifth of the chains is spliced with a chain of another language halfway,
    so that switches are learned too.
    """
    labels = sorted(set(languages))
    if not labels:
        return LanguageModel([UNKNOWN], np.zeros((1 << FEATURE_BITS, 1), np.float32), np.zeros((1, 1)))
    letters = in_words()
    found = [word_features(texts[i : i + 50], letters) for i in range(0, len(texts), 50)]  # a few at a time need little memory
    owner = np.concatenate([links + 50 * i for i, (links, _) in enumerate(found)])
    buckets = np.concatenate([features for _, features in found])
    chain, place, n = chains(owner)
    cells = np.zeros((n, CHAIN, buckets.shape[1]), dtype=np.int32)
    gold, filled = np.zeros((n, CHAIN), dtype=np.int32), np.zeros((n, CHAIN), dtype=bool)
    number = {name: i for i, name in enumerate(labels)}
    cells[chain, place], filled[chain, place] = buckets, True
    gold[chain, place] = np.array([number[x] for x in languages])[owner]
    random = np.random.default_rng(seed)
    full = np.flatnonzero(filled[:, -1])
    if len(full) > 1:
        a, b = random.choice(full, len(full) // 5 + 1), random.choice(full, len(full) // 5 + 1)
        joined = lambda x: np.concatenate([x, np.concatenate([x[a, : CHAIN // 2], x[b, CHAIN // 2 :]], axis=1)])
        cells, gold, filled = joined(cells), joined(gold), joined(filled)

    weights = np.zeros((1 << FEATURE_BITS, len(labels)), dtype=np.float32)
    transitions = np.zeros((len(labels), len(labels)))
    seen, seen_steps = np.full(weights.shape, 1e-6, dtype=np.float32), np.full(transitions.shape, 1e-6)
    for _ in range(rounds):
        for part in np.array_split(random.permutation(len(cells)), max(1, len(cells) // 500)):
            used = filled[part]
            chances, steps = forward_backward(weights[cells[part]].sum(axis=2), used, transitions)
            error = (np.eye(len(labels))[gold[part]] - chances)[used]
            at = cells[part][used]
            slope = np.stack([np.bincount(at.ravel(), np.repeat(error[:, k], at.shape[1]), len(weights)) for k in range(len(labels))], axis=1) / len(part)
            pair = gold[part][:, :-1][used[:, 1:]] * len(labels) + gold[part][:, 1:][used[:, 1:]]
            step_slope = (np.bincount(pair, minlength=transitions.size).reshape(transitions.shape) - steps) / len(part)
            slope[0] = 0
            seen += slope**2
            seen_steps += step_slope**2
            weights += (0.2 * slope / np.sqrt(seen)).astype(np.float32)
            transitions += 0.2 * step_slope / np.sqrt(seen_steps)
    return LanguageModel(labels, weights, transitions, letters)


def learn(docs: DataFrame, may_learn: Column, docs_per_language: int = 250, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Train on about ``docs_per_language`` documents of each language, chosen by a hash of their id.

    Only rows where ``may_learn`` holds and text, language and id are given are looked at.
    The chosen texts count as a whole.
    """
    known = docs.filter(may_learn & F.col(text_col).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(lang_col).cast("string").alias("language"), F.col(text_col).cast("string").alias("text")
    ).filter("language IS NOT NULL")
    chosen = F.lit(False)
    for language, n in known.groupBy("language").count().collect():  # one row per language
        chosen = chosen | ((F.col("language") == language) & (F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < 1_000_000 * docs_per_language / n))
    sample = known.filter(chosen).select("id", "language", "text").toArrow().sort_by("id")
    return fit(sample["text"].to_pylist(), sample["language"].to_pylist())


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, language, score, languages`` for every row of ``docs``.

    ``score`` is the language's share of the words' probability; ``languages`` lists
    all that hold a tenth or more, the largest first.  A text that is null or has no letter is ``und``
    with score 0.  Repeated rows get equal results; other columns are ignored.
    """
    # Broadcast values are pickled by reference, so executors get plain arrays and no class of this package.
    shared = docs.sparkSession.sparkContext.broadcast((model.labels, model.weights, model.transitions, model.letters))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageModel(*shared.value)
        for whole in batches:
            sizes = np.cumsum([len(t.as_py() or "") for t in whole.column("text")])
            cuts = [0, *(np.flatnonzero(np.diff(sizes // 1_000_000)) + 1).tolist(), whole.num_rows]  # about a million characters at a time
            for start, end in zip(cuts[:-1], cuts[1:], strict=True):
                batch = whole.slice(start, end - start)
                texts = [t if t and any(map(str.isalpha, t)) else "" for t in batch.column("text").to_pylist()]
                owner, chances = model.word_chances(texts)
                share = np.stack([np.bincount(owner, chances[:, k], len(texts)) for k in range(len(model.labels))], axis=1).astype(np.float64)
                n = share.sum(axis=1)
                share /= np.maximum(n, 1e-9)[:, None]
                best = share.argmax(axis=1)
                names = [model.labels[k] if n[i] else UNKNOWN for i, k in enumerate(best.tolist())]
                listed = [",".join(model.labels[k] for k in np.argsort(-row) if row[k] >= 0.1) for row in share]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array(names, pa.string()), pa.array(np.clip(share.max(axis=1), 0, 1), pa.float64()), pa.array(listed, pa.string())],
                    ["id", "language", "score", "languages"],
                )

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "id long, language string, score double, languages string")
