"""Running shot counts per player, season and zone while shot rows land.

Only the latest version of each shot event counts.  Three folders hold the progress:

* ``log/epoch=N/attempt=ID``     the shot versions that micro-batch N landed;
* ``totals/epoch=N/attempt=ID``  count deltas of all epochs up to N that no earlier
  entry covers: +1 for the group of a shot's new current version, -1 for the group of
  the version it replaced (a correction can move a make to a miss, or a shot to
  another zone);
* ``done`` and ``merged``        name, per epoch, the attempt that completed its entry in
  ``log`` or ``totals``.  They are written last, so what a stopped attempt leaves
  behind is never read.

Finding the versions that corrections replace takes a pass over the log.  So landed
epochs are merged into the totals together, each time the log has grown by half:
all passes together then read a few times what landed, however many micro-batches it
came in.  The counts are the sum of all deltas, those of epochs not merged yet
included, so every correction shows as soon as its epoch is done.

A replayed epoch that is done is skipped, so replays neither double nor lose a
contribution.  Verbatim repeats and versions older than the current one change nothing.
"""

from __future__ import annotations

import math
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scorelake.functions.columns import ratio

KEY = ["game_id", "game_event_id"]
GROUP = ["player_id", "season", "shot_zone_basic"]
LOG_SCHEMA = (
    "game_id string, game_event_id bigint, fetched_at timestamp, player_id bigint, "
    "season string, shot_zone_basic string, made bigint"
)
TOTALS_SCHEMA = "player_id bigint, season string, shot_zone_basic string, d_attempts bigint, d_made bigint"
MERGE_GROWTH = 1.5


def _completed(spark: SparkSession, path: str) -> DataFrame | None:
    """The attempt that completed each epoch, or None before the first."""
    try:
        done = spark.read.schema("value string, epoch bigint").text(path)
    except AnalysisException:
        return None
    return done.select("epoch", F.col("value").alias("attempt"))


def _is_done(spark: SparkSession, root: str, epoch: int) -> bool:
    try:
        return not spark.read.text(f"{root}/done/epoch={epoch}").isEmpty()
    except AnalysisException:
        return False


def _read_entries(spark: SparkSession, path: str, schema: str, completed: DataFrame) -> DataFrame:
    entries = spark.read.schema(f"{schema}, epoch bigint, attempt string").parquet(path)
    return entries.join(F.broadcast(completed), ["epoch", "attempt"])


def _write_entry(spark: SparkSession, rows: DataFrame, path: str, marker: str, epoch: int) -> None:
    """Write ``rows`` as an epoch's entry below ``path``, then name the attempt below ``marker``."""
    attempt = f"a{uuid.uuid4().hex}"
    rows.write.mode("errorifexists").parquet(f"{path}/epoch={epoch}/attempt={attempt}")
    spark.range(1).select(F.lit(attempt).alias("value")).coalesce(1).write.mode("append").text(f"{marker}/epoch={epoch}")


def _logged(spark: SparkSession, root: str) -> DataFrame | None:
    """The attempt that completed each epoch, and whether the totals have ``counted`` it."""
    done, merged = _completed(spark, f"{root}/done"), _completed(spark, f"{root}/merged")
    if done is None or merged is None:
        return None if done is None else done.withColumn("counted", F.lit(False))
    last = merged.agg(F.max("epoch").alias("last"))
    return done.crossJoin(F.broadcast(last)).select("epoch", "attempt", F.coalesce(F.col("epoch") <= F.col("last"), F.lit(False)).alias("counted"))


def _deltas(spark: SparkSession, root: str, logged: DataFrame) -> DataFrame:
    """What the epochs that are not counted yet change in the counts of the others.

    Of equal versions the first landed is current.
    """
    log = _read_entries(spark, f"{root}/log", LOG_SCHEMA, logged)
    shot = Window.partitionBy(*KEY).orderBy(F.col("fetched_at").desc(), "epoch")
    whole = shot.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    version = F.struct(*GROUP, "made")
    current = (
        log.repartition(*KEY)
        .select("counted", version.alias("new"), F.first(F.when(F.col("counted"), version), ignorenulls=True).over(whole).alias("old"), F.row_number().over(shot).alias("place"))
        .filter((F.col("place") == 1) & ~F.col("counted"))
    )
    changes = current.select(F.explode(F.array(
        F.struct(F.lit(1).alias("sign"), F.col("new").alias("version")),
        F.struct(F.lit(-1).alias("sign"), F.col("old").alias("version")),
    )).alias("change")).select("change.sign", "change.version").filter(F.col("version").isNotNull())
    return changes.groupBy(*[F.col(f"version.{c}").alias(c) for c in GROUP]).agg(
        F.sum("sign").cast("bigint").alias("d_attempts"), F.sum(F.col("sign") * F.col("version.made")).cast("bigint").alias("d_made")
    )


def merge_due(epoch: int) -> bool:
    """Whether the log has grown by half since the last epoch for which this held."""
    return int(math.log(epoch + 2, MERGE_GROWTH)) > int(math.log(epoch + 1, MERGE_GROWTH))


def merge_shot_batch(root: str, batch: DataFrame, epoch: int, spark: SparkSession | None = None) -> None:
    """Log the shot versions of a micro-batch, and merge the log into the totals where that is due.

    ``spark`` is the session that merges; a stream's own session does not adapt its
    plans to the size of the log.
    """
    spark = spark or batch.sparkSession
    if _is_done(spark, root, epoch):
        return
    made = F.when(F.col("shot_made_flag") == 1, 1).otherwise(0).cast("bigint")
    _write_entry(spark, batch.select(*KEY, "fetched_at", *GROUP, made.alias("made")), f"{root}/log", f"{root}/done", epoch)
    if merge_due(epoch):
        _write_entry(spark, _deltas(spark, root, _logged(spark, root)), f"{root}/totals", f"{root}/merged", epoch)


def start_shot_count_stream(source: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    spark = source.sparkSession
    writer = source.writeStream.foreachBatch(lambda df, epoch: merge_shot_batch(root, df, epoch, spark)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def shot_counts(spark: SparkSession, root: str) -> DataFrame:
    """Current counts: the sum of all deltas per player, season and zone."""
    logged, merged = _logged(spark, root), _completed(spark, f"{root}/merged")
    if logged is None:
        return spark.createDataFrame([], "player_id bigint, season string, shot_zone_basic string, attempts bigint, made bigint, pct double")
    if merged is None:
        deltas = _deltas(spark, root, logged)
    else:
        deltas = _read_entries(spark, f"{root}/totals", TOTALS_SCHEMA, merged).drop("epoch", "attempt")
        if not logged.filter(~F.col("counted")).isEmpty():
            deltas = deltas.unionByName(_deltas(spark, root, logged))
    g = (
        deltas.groupBy(*GROUP)
        .agg(F.sum("d_attempts").cast("bigint").alias("attempts"), F.sum("d_made").cast("bigint").alias("made"))
        .filter(F.col("attempts") > 0)
    )
    return g.withColumn("pct", ratio("made", "attempts"))
