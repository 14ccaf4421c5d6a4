"""From landed documents to training sequences, in five stages.

Each stage is a function ``(spark, docs, data_root)`` that works on all rows the
stage before it kept.  All but the last return the columns of ``docs``.
``run`` applies them in order and writes each result to the shared folder, so a
lost executor never sets the pipeline back by more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.llm.line_dedup import apply_keep_bitmaps, repeated_line_bitmaps
from scorelake.llm.mixing import mix_sources
from scorelake.llm.near_dedup import near_duplicates
from scorelake.llm.packing import pack_documents
from scorelake.llm.quality import classify
from scorelake.llm.queries import tokenizer_file
from scorelake.llm.storage import row_key, stored


def good_documents(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """Documents without those that the quality classifier rejects as junk or abuse."""
    labels = spark.read.parquet(f"{data_root}/labels.parquet")
    rejected = classify(docs, labels).filter("NOT kept").select(F.struct("id", "text_key").alias("rejected"))
    return docs.join(rejected, row_key() == F.col("rejected"), "left_anti")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """Documents without the lines that ten or more of them share; ``n_chars`` follows the text."""
    cleaned = apply_keep_bitmaps(docs, repeated_line_bitmaps(docs), count_col="lines dropped")
    if "n_chars" in docs.columns:
        now = F.length("text").cast(docs.schema["n_chars"].dataType)
        cleaned = cleaned.withColumn("n_chars", F.when(F.col("lines dropped") > 0, now).otherwise(F.col("n_chars")))
    return cleaned.select(*[F.col(f"`{c}`") for c in docs.columns])


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """One document of each group of near duplicates, the one that was stored first.

    Rows are told apart by their place, so ids may repeat or be missing: of equal rows
    one stays, and a text that resembles no other stays whatever its id.  Documents
    without words resemble nothing.
    """
    placed = stored(docs.withColumn("place in input", F.monotonically_increasing_id()), "placed-documents")
    extra = near_duplicates(placed, id_col="place in input").filter("NOT kept").select(F.col("id").alias("extra place"))
    return placed.join(extra, F.col("place in input") == F.col("extra place"), "left_anti").drop("place in input")


def mixed_by_weight(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """Each document as often as the mix of sources takes it: never, once or twice.

    Rows that repeat both id and text are taken alike, as often as they are on average.
    """
    copies = mix_sources(docs).groupBy(F.struct("id", "text_key").alias("mixed")).agg(F.round(F.avg("copies")).cast("int").alias("mixed copies"))
    taken = docs.join(copies.filter(F.col("mixed copies") > 0), row_key() == F.col("mixed"))
    repeats = F.explode(F.array_repeat(F.lit(0), F.col("mixed copies")))
    return taken.select(*[F.col(f"`{c}`") for c in docs.columns], repeats.alias("copy number")).drop("copy number")


def packed_sequences(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """The place of each document's pieces in sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_file()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_repeated_lines),
    ("near-duplicate removal", without_near_duplicates),
    ("source mix", mixed_by_weight),
    ("sequence packing", packed_sequences),
]


def run(spark: SparkSession, data_root: str) -> DataFrame:
    """Apply all stages to the landed documents."""
    docs = spark.read.parquet(f"{data_root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_root), name.replace(" ", "-"))
    return docs
