"""Continuous event load: event files as they land, each event id stored once.

Each micro-batch is filtered to one event type, tagged with the match of its
file and reshaped like the batch load, then merged into the stored events:

* ids not yet stored are appended;
* an id already stored under a *higher* match id is replaced by the copy of
  the lower match, so the result does not depend on arrival order.

Off-pitch locations of every micro-batch are appended to a violations table,
once per epoch: a replayed micro-batch reports nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scorelake.operators.documents import append_documents, insert_new_documents
from scorelake.operators.quality import location_violations
from scorelake.operators.tables import TableStore
from scorelake.plans.football import EVENT_TYPE, one_per_id, reshape_event_documents, typed_events


def landed_stream(spark: SparkSession, path: str, schema, files_per_batch: int = 1) -> DataFrame:
    """A stream of the Parquet files landing at ``path``.

    ``path`` may be a pattern; ``{table}.parquet*`` reads a table stored as one
    file as well as a folder of part files.
    """
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def merge_event_batch(store: TableStore, events_table: str, batch: DataFrame, event_type: str = EVENT_TYPE, violations_table: str = "violations", epoch: int = 0) -> None:
    typed = typed_events(batch, event_type)
    best = reshape_event_documents(one_per_id(typed)).checkpoint(eager=True)  # worked out once, as it is compared and stored
    if not store.exists(violations_table) or store.read(violations_table).filter(F.col("epoch") == epoch).isEmpty():
        append_documents(store, violations_table, location_violations(typed).withColumn("epoch", F.lit(epoch).cast("long")))
    spec = store.spec(events_table)
    if spec is None:
        append_documents(store, events_table, best)
        return
    stored = store._read(spec).select("id", F.col("match_id").alias("stored_match"))
    repeated = stored.join(best.select("id"), "id", "left_semi")
    moved = best.select("id", "match_id").join(repeated, "id").filter(F.col("match_id") < F.col("stored_match")).select("id")
    if not moved.isEmpty():
        lower = best.join(moved, "id", "left_semi").checkpoint(eager=True)
        keep = store._read(spec).join(lower.select("id"), "id", "left_anti")
        store.replace_data(spec, keep.unionByName(lower, allowMissingColumns=True))
    insert_new_documents(store, events_table, best, "id")


def start_event_stream(
    source: DataFrame,
    store: TableStore,
    checkpoint: str,
    events_table: str = "events",
    event_type: str = EVENT_TYPE,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the load; with ``available_now`` it stops once everything landed is read."""
    writer = source.writeStream.foreachBatch(
        lambda df, epoch: merge_event_batch(store, events_table, df, event_type, epoch=epoch)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
