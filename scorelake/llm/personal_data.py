"""Personal data: patterns, and words that give protected values away.

Mail and network addresses, card and phone numbers are found by pattern.  What
stands next to them can reveal them as well: a word that is rare in the corpus
but keeps appearing beside one address tells most of what the address would.
So the corpus is asked, for each word near a protected value, in which share of
the texts with the word the value stands too, and how many bits the word gives
about it.  Words above the disclosure thresholds become spans of their own,
wherever they stand in a text: ``remove`` where they give the value away nearly
always, ``generalise`` where they do so often.

Everything is DataFrame expressions.  A pattern is matched twice, for its matches
and for what lies between them; the lengths of both give the positions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelake.llm.storage import row_key, stored

KINDS = ("email", "ip", "card", "phone", "generalise", "remove")
_SPAN = "array<struct<start:int,kind:int,end:int>>"
_NAME = "A-Za-z0-9._%+-"
#: A match starts where a run of its characters starts, or where the last match
#: ended; saying so keeps the search linear on very long runs.
EMAIL = rf"(?=[{_NAME}])(?:\G|(?<![{_NAME}]))[{_NAME}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?=[0-9])(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_BYTE_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})(?:\.|$)){4}$"
#: Adding to a list copies it, so the matches of a text are walked in blocks of this many.
_BLOCK = 256
#: What words and identifiers are made of: letters, their marks, and digits.
_IN_WORD = r"[\p{L}\p{M}\p{N}]"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit fits: every second digit from the right counts double."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        double = digit * 2
        return total + F.when(i % 2 == 0, digit).when(double > 9, double - 9).otherwise(double)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _located(text: Column, pattern: Column, kind: int, valid: Callable[[Column], Column]) -> Column:
    """Spans of the pattern's matches that are ``valid``, in code points."""
    nothing = F.array().cast(_SPAN)

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        span = F.array(F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end")))
        kept = F.when(valid(pair["match"]), F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.alias("at"), kept.alias("spans"))

    def add_block(state: Column, block: Column) -> Column:
        start = F.struct(state["at"].alias("at"), nothing.alias("spans"))
        walked = F.array(F.aggregate(block, start, step))
        return F.get(F.transform(walked, lambda w: F.struct(w["at"].alias("at"), F.concat(state["blocks"], F.array(w["spans"])).alias("blocks"))), 0)

    def walk_blocks(pairs: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.size(pairs) - 1, F.lit(_BLOCK)), lambda first: F.slice(pairs, first + 1, _BLOCK))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("blocks"))
        return F.flatten(F.aggregate(blocks, start, add_block, lambda s: s["blocks"]))

    def walk(found: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
        pairs = F.zip_with(found, gaps, lambda match, gap: F.struct(match.alias("match"), gap.alias("gap")))
        return F.when(F.size(found) > 0, F.get(F.transform(F.array(pairs), walk_blocks), 0)).otherwise(nothing)

    # A list of one, so that the matches are searched for once and used three times.
    return F.get(F.transform(F.array(F.regexp_extract_all(text, pattern, F.lit(0))), walk), 0)


def pattern_spans(text: Column) -> Column:
    """Addresses and numbers in a text, ordered by start, then kind."""
    nothing = F.array().cast(_SPAN)
    n_digits = lambda m, low, high: F.length(_digits(m)).between(low, high)
    has_digit = F.col("text").rlike("[0-9]")
    return F.array_sort(F.concat(
        F.when(F.contains(text, F.lit("@")), _located(text, F.lit(EMAIL), 0, lambda m: F.lit(True))).otherwise(nothing),
        F.when(has_digit, _located(text, F.lit(IP), 1, lambda m: m.rlike(_BYTE_PARTS))).otherwise(nothing),
        F.when(has_digit, _located(text, F.lit(CARD), 2, lambda m: F.when(n_digits(m, 12, 19), _luhn(_digits(m))).otherwise(False))).otherwise(nothing),
        F.when(F.contains(text, F.lit("+")), _located(text, F.lit(PHONE), 3, lambda m: n_digits(m, 9, 15))).otherwise(nothing),
    ))


def _disclosing_words(found: DataFrame, rows: DataFrame, min_texts: int, min_share: float, min_bits: float, context: int) -> tuple[DataFrame, DataFrame]:
    """Words that reveal a protected value (``word, share``), and the documents with candidate words."""
    span = F.col("span")
    # One character more than the context tells whether its edge cuts a word.
    before = F.substring(F.col("text"), F.greatest(span["start"] - context - 1, F.lit(0)) + 1, F.least(span["start"], F.lit(context + 1)))
    before = F.when(span["start"] > context, F.regexp_replace(before, f"^{_IN_WORD}+", "")).otherwise(before)
    after = F.substring(F.col("text"), span["end"] + 1, F.lit(context + 1))
    after = F.when(F.length(after) > context, F.regexp_replace(after, f"(?<!{_IN_WORD}){_IN_WORD}+$", "")).otherwise(after)
    value = F.lower(F.substring(F.col("text"), span["start"] + 1, span["end"] - span["start"]))
    spans = found.select(F.col("doc.text_key").alias("text_key"), "text", F.explode("spans").alias("span"))
    n_texts, = rows.agg(F.count_distinct("doc.text_key")).first()
    held = stored(spans.select("text_key", value.alias("value")).distinct(), "text-values")
    values = held.groupBy("value").agg(F.count("*").alias("n_value")).filter(F.col("n_value") >= min_texts)
    beside = spans.select(value.alias("value"), F.explode(_words(F.concat_ws(" ", before, after))).alias("word")).distinct()
    pairs = stored(beside.join(values, "value"), "value-words")
    # A word stands in at least as many texts as there are with it among those that hold protected
    # values, so common words are ruled out before the whole corpus is counted.
    inside = stored(
        found.select("doc.text_key", F.explode(F.array_distinct(_words(F.col("text")))).alias("word"))
        .join(pairs.select("word").distinct(), "word").distinct(), "value-text-words"
    )
    n_inside = inside.groupBy("word").agg(F.count("*").alias("n_inside")).filter(F.col("n_inside") >= min_texts)
    pairs = stored(pairs.join(n_inside, "word").filter(F.col("n_value") >= min_share * F.col("n_inside")), "value-words")
    n_both = (
        inside.join(pairs.select("value", "word"), "word").join(held, ["text_key", "value"])
        .groupBy("value", "word").agg(F.count("*").alias("n_both")).filter(F.col("n_both") >= min_texts)
    )
    pairs = stored(pairs.join(n_both, ["value", "word"]).filter(F.col("n_both") >= min_share * F.col("n_inside")).drop("n_inside"), "value-words")
    words = stored(pairs.select("word").distinct(), "candidate-words")
    holders = stored(
        rows.select("doc", F.explode(F.array_distinct(_words(F.col("text")))).alias("word")).join(words, "word"), "word-documents"
    )
    counts = holders.groupBy("word").agg(F.count_distinct("doc.text_key").alias("n_word"))
    share = F.col("n_both") / F.col("n_word")
    revealing = (
        pairs.join(counts, "word").withColumn("share", share)
        .filter((share >= min_share) & (F.log2(share * n_texts / F.col("n_value")) >= min_bits))
        .groupBy("word").agg(F.max("share").alias("share"))
    )
    return stored(revealing, "revealing-words"), holders


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(f"{_IN_WORD}++"), F.lit(0))


def find_personal_data(
    docs: DataFrame,
    min_texts: int = 3,
    min_share: float = 0.5,
    remove_share: float = 0.9,
    min_bits: float = 3.0,
    context: int = 250,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``id, text_key, spans`` for every row of ``docs``.

    ``spans`` lists ``start, kind, end`` in code points (end exclusive), ordered by
    start and kind; ``kind`` counts ``KINDS`` from 0.  A word or
    identifier that stands within ``context`` code points of a protected value in some
    text is disclosing if at least ``min_texts`` different texts hold both, wherever in the text, those are
    at least ``min_share`` of the texts with the word, and it tells at least ``min_bits`` about the value; from ``remove_share`` on it is to be removed, below
    to be generalised.  Repeated texts are evidence once.  A null text has no
    spans; rows that repeat an id are searched each for themselves.
    """
    text = F.col(text_col).cast("string")
    rows = docs.select(row_key(id_col, text_col).alias("doc"), F.coalesce(text, F.lit("")).alias("text"))
    found = stored(rows.withColumn("spans", pattern_spans(F.col("text"))).filter(F.size("spans") > 0), "protected-values")
    revealing, holders = _disclosing_words(found, rows, min_texts, min_share, min_bits, context)
    told = (
        holders.join(revealing, "word")
        .groupBy("doc").agg(F.collect_set(F.struct("word", (F.col("share") >= remove_share).alias("remove"))).alias("words"))
    )
    near = lambda w: F.concat(F.lit(f"(?iu)(?<!{_IN_WORD})"), w["word"], F.lit(f"(?!{_IN_WORD})"))
    always = lambda m: F.lit(True)
    word_spans = F.flatten(F.transform(
        "words", lambda w: F.when(w["remove"], _located(F.col("text"), near(w), 5, always)).otherwise(_located(F.col("text"), near(w), 4, always))
    ))
    worded = rows.join(stored(told, "revealed-documents"), "doc").select("doc", word_spans.alias("word_spans")).dropDuplicates(["doc"])
    base = found.select("doc", "spans").dropDuplicates(["doc"])
    nothing = F.array().cast(_SPAN)
    spans, extra = F.coalesce("spans", nothing), F.coalesce("word_spans", nothing)
    free = F.filter(extra, lambda e: ~F.exists(spans, lambda b: (b["start"] < e["end"]) & (e["start"] < b["end"])))
    return (
        rows.select("doc").join(base, "doc", "left").join(worded, "doc", "left")
        .select("doc.id", "doc.text_key", F.array_sort(F.concat(spans, free)).alias("spans"))
    )


def spans_as_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def sanitised(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets, removed words by nothing.

    Where spans overlap, the one that starts first stands for both.
    """
    names = F.array(*[F.lit("" if k == "remove" else f"[{k}]") for k in KINDS])

    def step(state: Column, s: Column) -> Column:
        out = F.concat(state["out"], F.substring(text, state["at"] + 1, s["start"] - state["at"]), F.get(names, s["kind"]))
        return F.when(s["start"] >= state["at"], F.struct(s["end"].alias("at"), out.alias("out"))).otherwise(
            F.struct(F.greatest(s["end"], state["at"]).alias("at"), state["out"].alias("out"))
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(spans, start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
