"""Finding license notices by diagonal voting.

Texts and license templates are cut into rolling word triples, and all of a
document's triples are joined to the templates' positions.  A notice that stands
in the text lines its hits up on one diagonal, the text position less the
template position; a word added or left out moves the rest to a neighbouring one.
Hits are counted per diagonal, neighbouring diagonals are merged, and what covers
enough of the template counts as found.  Everything is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorelake.llm.storage import row_key, stored

#: Short phrases that must stand word for word: phrase, label.
PHRASES = (
    ("under the mit license", "mit"),
    ("apache license version 2", "apache-2"),
    ("cc by nc", "cc-by-nc"),
)
#: Longer notices that may be worded slightly differently: text, label, and the
#: words that tell the license from others or a notice from a mere mention.
NOTICES = (
    ("permission is hereby granted free of charge to any person obtaining a copy of this software", "mit"),
    ("licensed under the terms of the mit license", "mit", "mit license"),
    ("use of this source code is governed by an mit style license that can be found in the license file", "mit", "mit style"),
    ("licensed under the apache license version 2 0 the license", "apache-2", "apache license", "version 2"),
    ("licensed under the apache license 2 0", "apache-2", "license 2"),
    ("you may obtain a copy of the license at http www apache org licenses license 2 0", "apache-2", "apache org", "license 2"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd"),
    ("use of this source code is governed by a bsd style license that can be found in the license file", "bsd", "bsd style"),
    ("licensed under the terms of the bsd license", "bsd", "bsd license"),
    ("licensed under the gnu general public license version 3", "gpl-3", "under the", "gnu general", "version 3"),
    ("under the terms of the gnu general public license as published by the free software foundation either version 3 of the license", "gpl-3", "gnu general", "version 3"),
    ("under the terms of the gnu general public license version 3 as published by the free software foundation", "gpl-3", "gnu general", "version 3"),
    ("gnu general public license version 3 29 june 2007", "gpl-3", "gnu general", "june 2007"),
    ("licensed under the gnu general public license version 2", "gpl-2", "under the", "gnu general", "version 2"),
    ("under the terms of the gnu general public license as published by the free software foundation either version 2 of the license", "gpl-2", "gnu general", "version 2"),
    ("under the terms of the gnu general public license version 2 as published by the free software foundation", "gpl-2", "gnu general", "version 2"),
    ("gnu general public license version 2 june 1991", "gpl-2", "gnu general", "june 1991"),
    ("licensed under the gnu lesser general public license", "lgpl", "under the", "gnu lesser"),
    ("under the terms of the gnu lesser general public license as published by the free software foundation", "lgpl", "terms of", "gnu lesser"),
    ("under the terms of the gnu library general public license as published by the free software foundation", "lgpl", "terms of", "gnu library"),
    ("gnu lesser general public license version 3 29 june 2007", "lgpl", "gnu lesser", "june 2007"),
    ("gnu lesser general public license version 2 1 february 1999", "lgpl", "gnu lesser", "february 1999"),
    ("gnu library general public license version 2 june 1991", "lgpl", "gnu library", "june 1991"),
    ("subject to the terms of the mozilla public license", "mpl", "mozilla public"),
    ("the contents of this file are subject to the mozilla public license version 1 1", "mpl", "mozilla public"),
    ("mozilla public license version 2 0 1 definitions", "mpl", "mozilla public", "1 definitions"),
    ("licensed under a creative commons attribution noncommercial", "cc-by-nc", "attribution noncommercial"),
    ("licensed under the creative commons attribution noncommercial", "cc-by-nc", "attribution noncommercial"),
    ("licensed under a creative commons attribution non commercial", "cc-by-nc", "attribution non commercial"),
    ("licensed under a creative commons attribution sharealike", "cc-by-sa", "attribution sharealike"),
    ("licensed under the creative commons attribution sharealike", "cc-by-sa", "attribution sharealike"),
    ("licensed under a creative commons attribution share alike", "cc-by-sa", "attribution share alike"),
)
#: Letters and digits, and whatever is not ASCII.
WORD = r"[a-z0-9\x{80}-\x{10FFFF}]++"
ANY_CASE_WORD = r"[A-Za-z0-9\x{80}-\x{10FFFF}]++"
_GRAM = 3


def _words(text: Column) -> Column:
    lowered = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0))


def _grams(words: str) -> Column:
    """Hashes of the rolling triples of a column of words; null where there is none."""
    place = F.sequence(F.lit(0), F.size(words) - _GRAM)
    return F.when(F.size(words) >= _GRAM, F.transform(place, lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(_GRAM)])))


def templates(spark: SparkSession, phrases: Sequence[tuple[str, str]], notices: Sequence[tuple[str, ...]]) -> DataFrame:
    """``template, label, exact, n_grams, n_names, at, gram, names``: every triple of every template.

    ``names`` lists those of the template's distinguishing words that the triple holds.
    """
    listed = [(text, label, names, exact) for texts, exact in ((phrases, True), (notices, False)) for text, label, *names in texts]
    rows = F.array(*[
        F.struct(F.lit(i).alias("template"), F.lit(t).alias("text"), F.lit(label).alias("label"), F.lit(e).alias("exact"), F.array(*map(F.lit, names)).cast("array<string>").alias("all_names"))
        for i, (t, label, names, e) in enumerate(listed)
    ])
    triple = F.concat(F.lit(" "), F.array_join(F.slice("words", F.col("at") + 1, _GRAM), " "), F.lit(" "))
    return (
        spark.range(1).select(F.inline(rows))
        .withColumn("words", _words(F.col("text"))).withColumn("grams", _grams("words"))
        .select("template", "label", "exact", "words", "all_names", F.size("grams").alias("n_grams"), F.posexplode("grams").alias("at", "gram"))
        .withColumn("names", F.filter("all_names", lambda name: F.contains(triple, F.concat(F.lit(" "), name, F.lit(" ")))))
        .withColumn("n_names", F.size("all_names")).drop("words", "all_names")
    )


def scan_licenses(
    docs: DataFrame,
    phrases: Sequence[tuple[str, str]] = PHRASES,
    notices: Sequence[tuple[str, ...]] = NOTICES,
    min_cover: float = 0.7,
    slack: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """License notices of every row of ``docs``.

    Columns ``id, n_words, n_phrases`` (places where a phrase stands),
    ``first_word, last_word`` (the smallest and largest start of those, null without any),
    ``phrase_labels, labels`` (sorted, comma-joined; the second with the notices'
    labels too) and ``score`` (largest share of a template found).  A notice
    counts from ``min_cover`` of its word triples on, on diagonals at most
    ``slack`` words apart; from seven words on it may always lose three triples,
    as many as one changed word takes.  The distinguishing words listed after its
    label (two or three in a row) must stand in the text.  Templates need three
    words at least.  A null text
    is empty; rows that repeat an id are scanned each for themselves.
    """
    text = F.col(text_col).cast("string")
    keyed = docs.select(row_key(id_col, text_col).alias("doc"), text.alias("text"))
    listed = F.broadcast(templates(docs.sparkSession, phrases, notices))  # as many rows as the templates have words
    hits = (
        keyed.select("doc", _words(F.col("text")).alias("words"))
        .select("doc", F.posexplode(_grams("words")).alias("word_no", "gram"))
        .join(listed, "gram")
        .groupBy("doc", "template", "label", "exact", "n_grams", "n_names", (F.col("word_no") - F.col("at")).alias("diagonal"))
        .agg(F.collect_set("at").alias("found"), F.flatten(F.collect_set("names")).alias("names"))
    )
    one_change = F.when(F.col("n_grams") >= 5, (F.col("n_grams") - _GRAM) / F.col("n_grams")).otherwise(1.0)
    needed = F.least(F.lit(min_cover), one_change)
    along = Window.partitionBy("doc", "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(along) > slack)
    spans = (
        stored(hits, "license-hits")
        .withColumn("new", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("span", F.sum("new").over(along))
        .groupBy("doc", "template", "label", "exact", "n_grams", "n_names", "span")
        .agg(F.min("diagonal").alias("start"), F.size(F.array_distinct(F.flatten(F.collect_list("found")))).alias("n"), F.size(F.array_distinct(F.flatten(F.collect_list("names")))).alias("n_named"))
        .withColumn("cover", F.col("n") / F.col("n_grams"))
        .filter(F.when(F.col("exact"), F.col("cover") == 1).otherwise((F.col("cover") >= needed) & (F.col("n_named") == F.col("n_names"))))
    )
    around = Window.partitionBy("doc", "exact").orderBy("start").rangeBetween(-slack, slack)
    spans = spans.withColumn("best", F.max("cover").over(around)).filter("exact OR cover = best")  # of notices that share a beginning
    exact_start, exact_label = F.when(F.col("exact"), F.col("start")), F.when(F.col("exact"), F.col("label"))
    joined = lambda labels: F.array_join(F.sort_array(F.collect_set(labels)), ",")
    found = spans.groupBy("doc").agg(
        F.count(exact_start).alias("n_phrases"), F.min(exact_start).alias("first_word"), F.max(exact_start).alias("last_word"),
        joined(exact_label).alias("phrase_labels"), joined("label").alias("labels"), F.max("cover").alias("score"),
    )
    counted = keyed.select("doc", F.coalesce(F.regexp_count("text", F.lit(ANY_CASE_WORD)), F.lit(0)).cast("long").alias("n_words"))
    return counted.join(found, "doc", "left").select(
        "doc.id", "n_words", F.coalesce("n_phrases", F.lit(0)).cast("long").alias("n_phrases"),
        F.col("first_word").cast("long").alias("first_word"), F.col("last_word").cast("long").alias("last_word"),
        F.coalesce("phrase_labels", F.lit("")).alias("phrase_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
