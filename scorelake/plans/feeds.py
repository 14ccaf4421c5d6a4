"""Requests to the sources: which payloads to fetch and how fetching went."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorelake.functions.columns import feed_path_events, feed_path_matches


def feed_paths_for_keys(match_feed: DataFrame) -> DataFrame:
    """One events path per match and one matches path per competition season."""
    events = match_feed.select("match_id").distinct().select(
        F.lit("events").alias("feed"),
        F.col("match_id").cast("string").alias("request_key"),
        feed_path_events("match_id").alias("path"),
    )
    pairs = match_feed.select(
        F.col("competition.competition_id").alias("c"), F.col("season.season_id").alias("s")
    ).distinct()
    matches = pairs.select(
        F.lit("matches").alias("feed"),
        F.concat(F.col("c").cast("string"), F.lit("/"), F.col("s").cast("string")).alias("request_key"),
        feed_path_matches("c", "s").alias("path"),
    )
    return events.unionByName(matches)


def fetch_retry_summary(fetch_log: DataFrame) -> DataFrame:
    """Per feed: requests, paths, retried paths, paths whose latest request
    succeeded and paths that ended failed."""
    per_path = fetch_log.groupBy("feed", "path").agg(
        F.count(F.lit(1)).alias("requests"),
        F.max_by("status_code", F.struct("requested_at", "request_id")).alias("last_status"),
    )
    g = per_path.groupBy("feed").agg(
        F.sum("requests").cast("bigint").alias("requests"),
        F.count(F.lit(1)).alias("paths"),
        F.count_if(F.col("requests") > 1).alias("retried_paths"),
        F.count_if(F.col("last_status") == 200).alias("ok_paths"),
    )
    return g.withColumn("failed_paths", F.col("paths") - F.col("ok_paths"))


def table_preview(df: DataFrame, order_key: str, n: int = 10) -> DataFrame:
    """The first ``n`` rows by a unique key: a top-k, independent of partitioning."""
    return df.orderBy(order_key).limit(n)
