"""Data-quality checks: declared keys, references, cascading deletes and
coordinate ranges.  Checks report; they never reject or change rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.functions.columns import match_id_from_path
from scorelake.operators.tables import TableStore, check_key_columns

# Pitch bounds of event coordinates (x along the 120-long axis, y across 80).
PITCH_X = (0.0, 120.0)
PITCH_Y = (0.0, 80.0)


def key_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every key value carried by more than one row, with ``row_count``.

    Key names match columns with case ignored; a missing key column raises
    ``ValueError`` naming it.  NULLs group together as equal values.
    """
    cols = check_key_columns(df, keys)
    return (
        df.groupBy(*[F.col(c).alias(c.lower()) for c in cols])
        .agg(F.count(F.lit(1)).alias("row_count"))
        .filter(F.col("row_count") > 1)
    )


def orphans(
    child: DataFrame,
    child_column: str,
    parent: DataFrame,
    parent_column: str,
    child_table: str,
    parent_table: str,
) -> DataFrame:
    """Distinct non-NULL child values with no parent row, and how many child
    rows carry each.  Child rows are counted per value first (map-side), so
    a hot value costs one row per task."""
    counts = (
        child.filter(F.col(child_column).isNotNull())
        .groupBy(F.col(child_column).alias("value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    parents = parent.select(F.col(parent_column).alias("value")).distinct()
    return counts.join(parents, "value", "left_anti").select(
        F.lit(child_table).alias("child_table"),
        F.lit(child_column).alias("child_column"),
        F.lit(parent_table).alias("parent_table"),
        F.lit(parent_column).alias("parent_column"),
        F.col("value").cast("bigint").alias("value"),
        "row_count",
    )


class DeleteRefused(Exception):
    """A delete would orphan rows of a child whose reference says NO ACTION."""


def cascade_delete(store: TableStore, parent_table: str, doomed: DataFrame, children: Sequence[str]) -> int:
    """Delete the parent rows whose key is in ``doomed`` (one column named like
    the parent key) and follow the children's declared references.

    A reference with ``CASCADE`` removes the child rows too; with ``NO
    ACTION`` the whole delete is refused (nothing changes) when any child row
    refers to a doomed key.  Returns the number of parent rows deleted.
    """
    parent = store.spec(parent_table)
    if parent is None:
        raise ValueError(f"table {parent_table!r} does not exist")
    (pk,) = parent.primary_key
    doomed = doomed.select(F.col(doomed.columns[0]).alias("__key")).distinct().checkpoint(eager=True)
    plan = []
    for name in children:
        spec = store.spec(name)
        for fk in spec.foreign_keys:
            if fk.references_table != parent_table:
                continue
            rows = store._read(spec)
            hit = rows.join(doomed, F.col(fk.column) == F.col("__key"), "left_semi")
            if fk.on_delete != "CASCADE":
                if not hit.isEmpty():
                    raise DeleteRefused(f"{name}.{fk.column} refers to rows deleted from {parent_table}")
                continue
            keep = rows.join(doomed, F.col(fk.column) == F.col("__key"), "left_anti")
            plan.append((spec, keep))
    prows = store._read(parent)
    deleted = prows.join(doomed, F.col(pk) == F.col("__key"), "left_semi").count()
    for spec, keep in plan:
        store.replace_data(spec, keep)
    store.replace_data(parent, prows.join(doomed, F.col(pk) == F.col("__key"), "left_anti"))
    return deleted


def location_violations(events: DataFrame) -> DataFrame:
    """One row per event, match and axis whose two-element location lies off the pitch.

    Longer or missing lists and end locations are not checked.  Bounds are
    inclusive.  Repeated landings of the same event do not repeat rows.
    """
    if "match_id" not in events.columns:
        events = events.withColumn("match_id", match_id_from_path("file_path"))
    pts = events.filter(F.size("location") == 2).select(
        "id",
        "match_id",
        F.get("location", 0).alias("x"),
        F.get("location", 1).alias("y"),
    )
    long = pts.unpivot(["id", "match_id"], ["x", "y"], "axis", "value")
    lo = F.when(F.col("axis") == "x", PITCH_X[0]).otherwise(PITCH_Y[0])
    hi = F.when(F.col("axis") == "x", PITCH_X[1]).otherwise(PITCH_Y[1])
    bad = long.filter(~F.col("value").between(lo, hi))
    return bad.groupBy("id", "match_id", "axis").agg(F.min("value").alias("value"))
