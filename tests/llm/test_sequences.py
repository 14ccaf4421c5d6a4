"""Mixing, packing and the whole pipeline."""

import os
import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from scorelake.llm.mixing import mix_sources
from scorelake.llm.packing import pack_documents, plan_sequences
from scorelake.llm.queries import tokenizer_file


def test_mix_comes_near_its_targets(spark):
    rows = [(i, "w " * (1 + i * 7 % 50), None if i % 10 == 9 else "hot" if i % 3 else f"s{i % 7}", 0) for i in range(3000)]
    rows += [(None, None, "empty", 0), (1, "w w", "hot", 0), (1, "w w", "hot", 0)]
    mix = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string, slice int"))
    per_source = mix.groupBy("source").agg(
        F.sum("size").alias("size"), F.first("target").alias("target"), F.sum(F.col("copies") * F.col("size")).alias("taken"), F.max("copies").alias("most")
    ).collect()
    assert mix.count() == len(rows)
    assert abs(sum(r.target for r in per_source) - 1.5 * sum(r["size"] for r in per_source)) < 1
    for r in per_source:
        assert r.most <= 2 and r.target <= 2 * r["size"] and abs(r.taken - r.target) <= 0.03 * r.target + 50
    assert sorted(mix.select("id", "copies").collect(), key=str) == sorted(mix.select("id", "copies").collect(), key=str)


def test_plan_uses_every_piece_once_and_fills_exact_gaps():
    counts = {10: 3, 6: 2, 4: 2, 5: 3, 3: 1, 2: 1}
    plan = plan_sequences(counts, 10)
    used = defaultdict(int)
    for parts, times in plan:
        assert sum(parts) <= 10
        for size in parts:
            used[size] += times
    assert used == counts and sum(t for _, t in plan) == 7


def test_packed_pieces_rebuild_the_documents(spark):
    texts = ["a b c", None, "", "naïve Straße İstanbul ‘quote’", "it's 12 <|endoftext|> x\u001cy", "word " * 250, "we'll don't 'tis ok"] * 3
    found = pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), tokenizer_file(), length=64).collect()
    pieces, places = defaultdict(dict), defaultdict(list)
    for r in found:
        pieces[r.id][r.piece] = r
        places[r.sequence_id].append((r.offset, r.length))
    for spans in places.values():
        spans.sort()
        assert [o for o, _ in spans] == [sum(n for _, n in spans[:i]) for i in range(len(spans))] and sum(n for _, n in spans) <= 64
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        want = [(k, len(ids[k : k + 64]), zlib.crc32(ids[k : k + 64].tobytes())) for k in range(0, len(ids), 64)]
        assert [(p.start, p.length, p.ids_crc32) for _, p in sorted(pieces[i].items())] == want


def test_pipeline_stages_keep_the_columns(spark, data_root):
    root = f"{data_root}/odd"
    docs = spark.read.parquet(f"{root}/documents.parquet").limit(300).withColumn("kept", F.lit(1))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, root)
        assert after.columns == docs.columns
        docs = spark.createDataFrame(after.toArrow())
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_near_duplicate_stage_goes_by_row_whatever_the_ids(spark):
    text = lambda k: " ".join(f"w{k}x{i}" for i in range(60))
    rows = [(5, text(1)), (5, text(1)), (7, text(2)), (7, text(3)), (8, text(3) + " more"), (None, text(4)), (None, text(4)), (None, text(5)), (9, None), (9, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.without_near_duplicates(spark, docs, "")
    first_words = sorted((r.text or "").split(" ")[0] for r in kept.collect())
    assert kept.columns == docs.columns and first_words == ["", "", "w1x0", "w2x0", "w3x0", "w4x0", "w5x0"]
    assert corpus_pipeline.without_near_duplicates(spark, docs.limit(0), "").count() == 0
