"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelake.config import new_run_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Cuts the lineage with files that outlive any executor, computes a table
    once that several later steps read, and gives the planner its true size.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """A document's id together with the hash of its text, nulls included.

    Tells rows apart that share an id but not a text, and joins as one key.
    """
    text = F.col(text_col).cast("string")
    return F.struct(F.col(id_col).cast("long").alias("id"), F.xxhash64(text).alias("text_key"))
