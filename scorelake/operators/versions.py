"""Picking one row per key: first landed, latest version, earliest record.

All of these are a hash shuffle on the key followed by a ``row_number`` filter.
For first and earliest rows, Spark plans ``row_number() = 1`` with a
``WindowGroupLimit`` on both sides of the shuffle, so repeated versions are
thinned before they are moved.  Groups
are as small as a key's versions, so one hot player or team does not make one
hot task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__rn"
ROWS_PER_TASK = 250_000


def _as_cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    merge_null_keys: bool = False,
) -> DataFrame:
    """Keep the first row per key in ``order``.

    Rows with a NULL key part never conflict with anything, as in a SQL
    primary key; they all pass through unless ``merge_null_keys`` is set.
    """
    w = Window.partitionBy(*keys).orderBy(*_as_cols(order))
    any_null = F.lit(False)
    for k in [] if merge_null_keys else keys:
        any_null = any_null | F.col(k).isNull()
    first = df.filter(~any_null).withColumn(_RN, F.row_number().over(w)).filter(F.col(_RN) == 1).drop(_RN)
    return first if merge_null_keys else first.unionByName(df.filter(any_null))


def tasks_for(landed: DataFrame) -> int:
    """Tasks among which to deal a landed table, so that what each sorts does not grow with it."""
    usual = int(landed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(usual, -(-landed.count() // ROWS_PER_TASK))


def latest_per_key(df: DataFrame, keys: Sequence[str], version: str, tasks: int | None = None) -> DataFrame:
    """Keep the row with the greatest ``version`` per key (NULL keys group together).

    Rows tied on key and version must be copies of each other; any one is kept.
    Rows are dealt by key before they are sorted: most keys have one version, so sorting
    what a task read, often a whole large file, would only take memory.  They go to
    ``tasks`` tasks, or to as many as the session shuffles to.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(version).desc())
    dealt = df.repartition(*keys) if tasks is None else df.repartition(tasks, *keys)
    return dealt.withColumn(_RN, F.row_number().over(w)).filter(F.col(_RN) == 1).drop(_RN)


def earliest_per_key(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Keep the row with the smallest ``version`` per key."""
    w = Window.partitionBy(*keys).orderBy(F.col(version).asc())
    return df.withColumn(_RN, F.row_number().over(w)).filter(F.col(_RN) == 1).drop(_RN)


def union_batches(batches: Sequence[DataFrame]) -> DataFrame:
    """Concatenate batches by column name, keeping repeats; a column missing
    from a batch (top-level or nested) reads NULL there."""
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b, allowMissingColumns=True)
    return out
