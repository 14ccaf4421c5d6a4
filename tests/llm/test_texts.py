"""Language, personal data, licenses, fingerprints and quality of single texts.

All texts, addresses and numbers here are made up for the tests.
"""

import hashlib
import os
import subprocess
import sys
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

import scorelake
from scorelake.llm.fingerprints import fingerprint_documents
from scorelake.llm.language_id import fit, identify_languages, learn
from scorelake.llm.license_scan import scan_licenses
from scorelake.llm.personal_data import find_personal_data, sanitised, spans_as_text
from scorelake.llm.quality import classify


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, spans string")


def test_languages_of_held_out_documents(spark, data_root):
    frame = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = learn(frame, ~held_out)
    found = identify_languages(frame.filter(held_out), model).join(frame, F.col("id") == F.col("doc_id"))
    right, n = found.filter("text RLIKE '[a-z]{20}|( [^ \\\\n]*+){20}'").agg(F.avg((F.col("lang") == F.col("language")).cast("int")), F.count("*")).first()
    assert right > 0.98 and n > 100
    odd = identify_languages(docs(spark, [None, "", "12 + 3!", "12½ ² Ⅷ ①"]), model).collect()
    assert [(r.language, r.score) for r in odd] == [("und", 0.0)] * 4


def test_code_switched_text_is_labelled_part_by_part():
    english, german = "the thing that was there and then this other thing " * 8, "der sich und nicht auch eine schule machen ich werde " * 8
    model = fit([english] * 4 + [german] * 4, ["en"] * 4 + ["de"] * 4)
    _, chances = model.word_chances(["that other thing was there der schule werde ich nicht machen"])
    assert [model.labels[k] for k in chances.argmax(axis=1)] == ["en"] * 5 + ["de"] * 6


def test_text_without_spaces_is_read_to_its_end():
    shared, one, other = "天地玄黄宇宙洪荒", "日月盈昃辰宿列张寒来暑往", "秋收冬藏闰余成岁律吕调阳"
    model = fit([(shared + one) * 9] * 4 + [(shared + other) * 9] * 4, ["a"] * 4 + ["b"] * 4)
    owner, chances = model.word_chances([shared + one * 4, shared + other * 4])
    assert [model.labels[k] for k in chances[[np.flatnonzero(owner == i)[-1] for i in range(2)]].argmax(axis=1)] == ["a", "b"]
    assert np.bincount(owner).tolist() == [9, 9]


WITHOUT_THE_PACKAGE = """
import sys
sys.path.insert(0, {repository!r})
from scorelake.config import local_session
from scorelake.llm.language_id import fit, identify_languages
from scorelake.llm.quality import classify
spark = local_session(2)
docs = spark.createDataFrame([(1, "the thing", "s", "en"), (2, "und der", "s", "de")], "doc_id long, text string, source string, lang string")
found = identify_languages(docs, fit(["the thing that"] * 4 + ["und der die"] * 4, ["en"] * 4 + ["de"] * 4)).collect()
kept = classify(docs, spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int")).filter("kept").count()
print("found", [r.language for r in sorted(found)], kept)
"""


def test_executors_need_no_copy_of_the_package(tmp_path):
    code = WITHOUT_THE_PACKAGE.format(repository=str(Path(scorelake.__file__).parents[1]))
    elsewhere = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", code], cwd=tmp_path, env=elsewhere, capture_output=True, text=True, timeout=300)
    assert "found ['en', 'de'] 2" in done.stdout, done.stderr[-2000:]


def test_personal_data_by_pattern(spark):
    texts = [
        "mail a.b@c.example.com, x@y or 10.0.0.255 not 10.0.0.256", "card 4111 1111 1111 1111 call +1 (212) 555-0100.", None, "",
        "é😀 q@r.st_c@d.org", "7" * 30_000, "1.2.3.4.5 4111-1111-1111-1112",
    ]
    found = find_personal_data(docs(spark, texts)).select("id", spans_as_text(F.col("spans")).alias("s")).collect()
    assert {r.id: r.s for r in found} == {
        0: "email:5:22,ip:31:41", 1: "card:5:24,phone:30:47", 2: "", 3: "", 4: "email:3:9,email:9:17", 5: "", 6: "ip:0:7",
    }


def test_words_that_reveal_an_address_are_found_elsewhere(spark):
    texts = [f"item {i} ask Zorvanek at z@shop.example now" for i in range(5)] + ["later Zorvanek left"] + [f"ask for an item at now {i}" for i in range(60)]
    frame = docs(spark, texts)
    found = find_personal_data(frame, min_share=0.5).join(frame.select("doc_id", "text"), F.col("id") == F.col("doc_id"))
    clean = {r.id: r.t for r in found.select("id", sanitised(F.col("text"), F.col("spans")).alias("t")).collect()}
    assert clean[0] == "item 0 ask [generalise] at [email] now"
    assert clean[5] == "later [generalise] left" and clean[6] == texts[6]


def test_words_that_reveal_an_address_count_by_text(spark):
    far = " and so on" * 20
    texts = [f"Kim z@shop.example K7{far} {i}" for i in range(4)] + [f"Kim K7{far} z@shop.example {i}" for i in range(6)] + [f"and so on {i}" for i in range(90)]
    found = {r.id: r.s for r in find_personal_data(docs(spark, texts)).select("id", spans_as_text(F.col("spans")).alias("s")).collect()}
    assert found[0] == "remove:0:3,email:4:18,remove:19:21"
    assert found[4] == "remove:0:3,remove:4:6,email:207:221" and found[10] == ""


def test_words_far_from_an_address_are_found_within_the_context(spark):
    far = " and so on" * 20  # 200 characters
    texts = [f"Zorvanek{far} z@shop.example {i}" for i in range(4)] + [f"and so on {i}" for i in range(60)]
    spans = lambda **limits: find_personal_data(docs(spark, texts), **limits).filter("id = 0").select(spans_as_text(F.col("spans"))).first()[0]
    assert spans() == "remove:0:8,email:209:223" and spans(context=60) == "email:209:223"


def test_every_address_of_a_long_list_is_placed(spark):
    found = find_personal_data(docs(spark, ["é a@b.cc," * 20_000])).first().spans
    assert [(s.start, s.end) for s in found] == [(9 * i + 2, 9 * i + 8) for i in range(20_000)]


def test_license_notices(spark):
    texts = [
        "Under the MIT License. Again under the mit-license!", "CC BY-NC 4.0", "apache license version 3", None,
        "Redistribution and use in source and binary forms, with or without any modification, are permitted",
    ]
    got = {r.id: (r.n_words, r.n_phrases, r.first_word, r.last_word, r.phrase_labels, r.labels) for r in scan_licenses(docs(spark, texts)).collect()}
    assert got[0] == (9, 2, 0, 5, "mit", "mit")
    assert got[1] == (5, 1, 0, 0, "cc-by-nc", "cc-by-nc")
    assert got[2][1:] == (0, None, None, "", "") and got[3] == (0, 0, None, None, "", "")
    assert got[4][4:] == ("", "bsd")


def test_license_notices_in_their_usual_wordings(spark):
    gnu = "under the terms of the GNU {}General Public License as published by the Free Software Foundation, either version {} of the License"
    texts = {
        gnu.format("", 3): "gpl-3", gnu.format("", 2): "gpl-2", gnu.format("Lesser ", 3): "lgpl", gnu.format("Affero ", 3): "",
        "licensed under the Creative Commons Attribution-NonCommercial 4.0 License": "cc-by-nc",
        "licensed under the well-known GNU General Public License, version 2": "gpl-2",
        "subject to the terms of our Mozilla Public License": "mpl",
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007": "gpl-3",
        "If this is what you want to do, use the GNU Lesser General Public License instead of this License.": "",
    }
    got = {r.id: r.labels for r in scan_licenses(docs(spark, list(texts))).collect()}
    assert {text: got[i] for i, text in enumerate(texts)} == texts


def test_fingerprints_follow_the_text(spark):
    texts = ["".join(hashlib.sha256(f"{i} {j}".encode()).hexdigest() for j in range(60)) for i in range(6)]
    texts += [texts[0], "", None, "é"]
    got = {r.id: r for r in fingerprint_documents(docs(spark, texts)).collect()}
    assert len(got) == len(texts) and got[0].fingerprint == got[6].fingerprint
    for i, t in enumerate(texts):
        t, after = t or "", texts[(i + 1) % len(texts)] or ""
        half = len(t) // 2
        edited = t[: len(t) - half] + after[:half]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(t), hashlib.sha256(edited.encode()).hexdigest())
    assert all(0.4 < got[i].near_edited < 0.6 and got[i].near_next < 0.1 for i in range(5))
    assert got[5].near_next == 0 and got[7].near_next == 1


def test_quality_rejects_labelled_junk_only(spark, data_root):
    frame, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    train = labels.filter("doc_id % 3 != 0")
    judged = classify(frame, train).join(labels.filter("doc_id % 3 = 0"), F.col("id") == F.col("doc_id"))
    bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    caught, spared = judged.agg(F.avg(F.when(bad, (~F.col("kept")).cast("int"))), F.avg(F.when(~bad, F.col("kept").cast("int")))).first()
    assert caught > 0.95 and spared > 0.99
    neutral = classify(docs(spark, [None, "", "a"]).selectExpr("*", "'s' AS source", "null AS lang"), labels.limit(0)).collect()
    assert [r.kept for r in neutral] == [True] * 3


@pytest.mark.parametrize("operator", [find_personal_data, scan_licenses, fingerprint_documents])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(docs(spark, [])).count() == 0
