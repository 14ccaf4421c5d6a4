"""Nested match, event and envelope documents.

Landed documents keep their nesting (structs and lists).  An event's match is
known only from the file it came in (``events/{match_id}.json``); a match
list's competition and season only from ``matches/{competition}/{season}.json``.
Folders of raw JSON payloads are read with ``read_match_payloads`` and
``read_event_payloads``, which give the columns of the landed Parquet tables, or with
``read_documents_and_faults`` where files may be damaged or carry undeclared fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorelake.functions.columns import feed_path_matches, match_id_from_path


def read_json_documents(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Documents from files holding one JSON array each, with ``file_path`` and ``fetched_at``.

    A multi-line JSON file cannot be split, so parallelism comes from the
    number of files (one per match for events).
    """
    reader = spark.read.option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.json(path)
    return df.withColumns(
        {"file_path": F.col("_metadata.file_path"), "fetched_at": F.col("_metadata.file_modification_time")}
    )


def read_event_payloads(spark: SparkSession, folder: str, schema=None) -> DataFrame:
    """Events of the files ``events/{match_id}.json`` below ``folder``, ready to load."""
    return read_json_documents(spark, f"{folder}/events/*.json", schema)


def read_match_payloads(spark: SparkSession, folder: str, schema=None) -> DataFrame:
    """Matches of the lists ``matches/{competition}/{season}.json`` below ``folder``, ready to load."""
    docs = read_json_documents(spark, f"{folder}/matches/*/*.json", schema)
    return docs.withColumn("source_file", F.regexp_extract("file_path", r"matches/[^/]+/[^/]+\.json$", 0)).drop("file_path")


def read_documents_and_faults(spark: SparkSession, path: str, fields: str) -> tuple[DataFrame, DataFrame]:
    """Documents of the JSON array files at ``path``, and the files that are no JSON array.

    Documents get the columns of ``fields`` (a DDL list), so no file is read to infer a
    schema, and ``document``, a VARIANT of all that the source sent: fields that nobody
    declared are read from it with ``variant_get``.  The second table names each
    damaged file in ``file_path``; the others load without it.
    """
    files = spark.read.text(path, wholetext=True).select(
        "value", F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_modification_time").alias("fetched_at")
    )
    whole = F.json_array_length("value").isNotNull()
    texts = files.filter(whole).select("file_path", "fetched_at", F.explode(F.from_json("value", "array<string>")).alias("text"))
    documents = texts.select(F.from_json("text", fields).alias("typed"), F.try_parse_json("text").alias("document"), "file_path", "fetched_at")
    return documents.select("typed.*", "document", "file_path", "fetched_at"), files.filter(~whole).select("file_path", "fetched_at")


def matches_of(feed: DataFrame, competition_id: int, season_id: int) -> DataFrame:
    """Match records landed from one competition season's match list."""
    return feed.filter(
        F.col("source_file") == feed_path_matches(F.lit(competition_id), F.lit(season_id))
    )


def with_match_id(events: DataFrame) -> DataFrame:
    """Tag each event with the match id of the file it came from."""
    return events.withColumn("match_id", match_id_from_path("file_path"))


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event id, kept in the lowest match that holds it.

    Whole files that landed twice and events repeated in another match's file
    collapse; within the chosen match the earliest landing is kept.
    """
    tagged = with_match_id(events)
    w = Window.partitionBy("id").orderBy(
        F.col("match_id").asc_nulls_last(), F.col("fetched_at").asc(), F.col("index").asc()
    )
    return tagged.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")


def flatten(df: DataFrame, sep: str = "_") -> DataFrame:
    """Struct leaves become columns named by their path joined with ``sep``,
    lower case; lists stay lists.  A NULL parent gives NULL leaves."""
    from pyspark.sql.types import StructType

    cols = []

    def walk(prefix: list[str], dtype, expr):
        if isinstance(dtype, StructType):
            for f in dtype.fields:
                walk(prefix + [f.name], f.dataType, expr.getField(f.name))
        else:
            cols.append(expr.alias(sep.join(prefix).lower()))

    for f in df.schema.fields:
        walk([f.name], f.dataType, F.col(f"`{f.name}`"))
    return df.select(*cols)


def unwrap_envelopes(responses: DataFrame) -> DataFrame:
    """One row per element of each envelope's ``response`` list, with the
    envelope's id and request parameters; an empty list gives no rows."""
    return responses.select(
        "response_id",
        F.col("parameters.team").alias("request_team"),
        F.col("parameters.season").alias("request_season"),
        F.explode("response").alias("item"),
    )
