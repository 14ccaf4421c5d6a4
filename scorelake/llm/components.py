"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``links`` (columns ``a, b``, long).

    ``component`` is the smallest id reachable.  Each round points every node
    at its smallest neighbour (or itself), replaces both ends of each link by
    what they point at and drops links that became loops, so long chains
    shrink by a constant factor.  The smallest id of a component never
    moves, so it is what remains.  Hubs are safe: the minimum is combined
    before the shuffle, and the joins can be split.  Tables of each round go to
    the shared folder; the driver only learns whether links remain.
    Links with a null end are ignored; an empty table gives an empty result.
    """
    edges = stored(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .filter("a IS NOT NULL AND b IS NOT NULL AND a != b")
        .distinct(),
        "links",
    )
    labels = None
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        target = stored(
            both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("node"), F.least("a", "low").alias("target")),
            "targets",
        )
        if labels is None:
            labels = target.select(F.col("node").alias("id"), F.col("target").alias("component"))
        else:
            labels = stored(
                labels.join(target, F.col("component") == F.col("node"), "left").select(
                    "id", F.coalesce("target", "component").alias("component")
                ),
                "labels",
            )
        ends = target.select(F.col("node").alias("b"), F.col("target").alias("new_b"))
        edges = stored(
            edges.join(target, F.col("a") == F.col("node"))
            .join(ends, "b")
            .select(F.greatest("target", "new_b").alias("a"), F.least("target", "new_b").alias("b"))
            .filter("a != b")
            .distinct(),
            "links",
        )
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")) if labels is None else labels
