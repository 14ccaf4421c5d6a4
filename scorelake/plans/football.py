"""Football match and event loads, and analyses of the event feed.

Event loads replace a per-match loop with one plan over all event files:

1. filter one event type (exact, case-sensitive ``type.name``);
2. tag each event with the match id of its file;
3. range-check two-element locations and reshape coordinates;
4. keep each event id once, in the lowest match id that holds it;
5. anti-join the ids already stored and append the rest as whole documents.

Competition loads write events *before* the match documents, so a load that
stops midway is resumed by running it again: stored matches are detected and
stored event ids are never written twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorelake.functions.columns import (
    end_location_raw,
    end_location_to_struct,
    feed_path_events,
    location_raw,
    location_to_struct,
    match_id_from_path,
    ratio,
)
from scorelake.operators.documents import append_documents, stored_keys, unseen_documents
from scorelake.operators.quality import location_violations
from scorelake.operators.tables import TableStore
from scorelake.sources.documents import distinct_events, flatten, matches_of, with_match_id
from scorelake.operators.versions import earliest_per_key

COMPETITION = 43
SEASON_ID = 106
EVENT_TYPE = "Shot"
END_LOCATION_PARENTS = ("shot", "pass", "carry")

LOADED_EVENT_COLUMNS = [
    "id", "match_id", "index", "period", "minute", "second", "type_name", "team_id", "player_id",
    "location", "location_raw", "end_location", "end_location_raw", "xg", "outcome_name",
]


# -- reshaping ---------------------------------------------------------------------
def reshape_event_documents(events: DataFrame) -> DataFrame:
    """Coordinates of whole event documents, every other field kept.

    ``location`` ``[x, y]`` becomes ``{x, y}``; a list of another length is
    kept in ``location_raw``.  Inside ``shot``, ``pass`` and ``carry``,
    ``end_location`` of two or three elements becomes ``{x, y, z}`` and other
    lengths go to ``end_location_raw``; a NULL parent stays NULL.
    """
    out = events.withColumn("location_raw", location_raw("location")).withColumn(
        "location", location_to_struct("location")
    )
    for parent in END_LOCATION_PARENTS:
        if parent not in out.columns:
            continue
        fields = out.schema[parent].dataType.fieldNames()
        if "end_location" not in fields:
            continue
        src = F.col(parent).getField("end_location")
        out = out.withColumn(
            parent,
            F.when(
                F.col(parent).isNotNull(),
                F.col(parent)
                .withField("end_location_raw", end_location_raw(src))
                .withField("end_location", end_location_to_struct(src)),
            ),
        )
    return out


def loaded_event_view(docs: DataFrame) -> DataFrame:
    """The flat columns reported for stored event documents."""
    end_parents = [p for p in END_LOCATION_PARENTS if p in docs.columns]
    return docs.select(
        "id",
        "match_id",
        "index",
        "period",
        "minute",
        "second",
        F.col("type.name").alias("type_name"),
        F.col("team.id").alias("team_id"),
        F.col("player.id").alias("player_id"),
        "location",
        "location_raw",
        F.coalesce(*[F.col(f"{p}.end_location") for p in end_parents]).alias("end_location"),
        F.coalesce(*[F.col(f"{p}.end_location_raw") for p in end_parents]).alias("end_location_raw"),
        F.col("shot.xg").alias("xg"),
        F.col("shot.outcome.name").alias("outcome_name"),
    )


def typed_events(events: DataFrame, event_type: str) -> DataFrame:
    """Events of one type (exact match; events without a type drop out), tagged
    with their file's match id."""
    return with_match_id(events.filter(F.col("type.name") == event_type))


def one_per_id(events: DataFrame) -> DataFrame:
    """Each event id once: the copy in the lowest match id, earliest landing."""
    w = Window.partitionBy("id").orderBy(
        F.col("match_id").asc_nulls_last(), F.col("fetched_at").asc(), F.col("index").asc()
    )
    return events.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")


# -- loads ---------------------------------------------------------------------------
@dataclass
class EventLoadReport:
    """What an event load did.

    ``violations`` lists off-pitch coordinates (the events are still stored);
    ``outcomes`` gives per match the events found and inserted;
    ``missing`` names requested matches whose event file never landed.
    """

    stopped_early: bool
    new_matches: int
    events_inserted: int
    violations: DataFrame
    outcomes: DataFrame
    missing: DataFrame | None = None


def _outcomes(found: DataFrame, inserted: DataFrame, matches: DataFrame) -> DataFrame:
    f = found.groupBy("match_id").agg(F.countDistinct("id").alias("events_found"))
    i = inserted.groupBy("match_id").agg(F.countDistinct("id").alias("events_inserted"))
    j = matches.join(f, "match_id", "left").join(i, "match_id", "left")
    found_n = F.coalesce(F.col("events_found"), F.lit(0)).cast("bigint")
    ins_n = F.coalesce(F.col("events_inserted"), F.lit(0)).cast("bigint")
    return j.select(
        "match_id",
        found_n.alias("events_found"),
        ins_n.alias("events_inserted"),
        F.when(ins_n > 0, "inserted").when(found_n > 0, "none_new").otherwise("none_found").alias("outcome"),
    )


def load_match_events(
    store: TableStore,
    events_table: str,
    match_events: DataFrame,
    event_type: str = EVENT_TYPE,
    match_ids: DataFrame | None = None,
) -> EventLoadReport:
    """Insert new events of one type from every landed file (or only from the
    files of ``match_ids``), each id once in its lowest match."""
    typed = typed_events(match_events, event_type)
    if match_ids is not None:
        typed = typed.join(match_ids.select("match_id").distinct(), "match_id", "left_semi")
    batch = reshape_event_documents(one_per_id(typed))
    violations = location_violations(typed)
    fresh = unseen_documents(store, events_table, batch, "id").checkpoint(eager=True)  # worked out once, before it is stored
    new_ids = fresh.select("id", "match_id")
    inserted = append_documents(store, events_table, fresh)
    files = match_ids if match_ids is not None else with_match_id(match_events.select("file_path"))
    outcomes = _outcomes(typed.select("match_id", "id"), new_ids, files.select("match_id").distinct())
    return EventLoadReport(False, 0, inserted, violations, outcomes)


def half_loaded_matches(
    store: TableStore, events_table: str, match_events: DataFrame, event_type: str = EVENT_TYPE
) -> DataFrame:
    """``match_id`` of every landed file with events of the type that are not stored."""
    landed = typed_events(match_events, event_type).select("id", "match_id")
    known = stored_keys(store, events_table, "id")
    open_events = landed if known is None else landed.join(known, "id", "left_anti")
    return open_events.select("match_id").distinct()


def load_competition(
    spark: SparkSession,
    store: TableStore,
    match_feed: DataFrame,
    match_events: DataFrame,
    competition_id: int = COMPETITION,
    season_id: int = SEASON_ID,
    event_type: str = EVENT_TYPE,
    matches_table: str = "matches",
    events_table: str = "events",
    process_all: bool = False,
) -> EventLoadReport:
    """Store a competition season's unseen matches and their new events.

    Matches are the records landed from the competition season's match list,
    each from its earliest record.  Only unseen matches get their events
    processed, and the load stops early when no match is unseen.  With
    ``process_all`` stored matches are processed too where some of their events
    are not stored, which resumes a load that stopped at any point; ``missing``
    then names every feed match without an event file.
    """
    feed = earliest_per_key(matches_of(match_feed, competition_id, season_id), ["match_id"], "fetched_at")
    known = stored_keys(store, matches_table, "match_id")
    unseen = feed if known is None else feed.join(known, "match_id", "left_anti")
    # the set of unseen matches must not change when the matches are written
    new_ids = unseen.select("match_id").checkpoint(eager=True)
    new_count = new_ids.count()
    asked = targets = new_ids
    if process_all:
        asked = feed.select("match_id")
        open_matches = asked.join(half_loaded_matches(store, events_table, match_events, event_type), "match_id", "left_semi")
        targets = new_ids.unionByName(open_matches).distinct().checkpoint(eager=True)  # before their events are stored
    if new_count == 0 and not process_all:
        empty = spark.createDataFrame([], "match_id bigint, events_found bigint, events_inserted bigint, outcome string")
        return EventLoadReport(True, 0, 0, location_violations(match_events.limit(0)), empty,
                               spark.createDataFrame([], "match_id bigint"))
    report = load_match_events(store, events_table, match_events, event_type, targets)
    landed = match_events.select(match_id_from_path("file_path").alias("match_id")).distinct()
    missing = asked.join(landed, "match_id", "left_anti")
    append_documents(store, matches_table, unseen.join(new_ids, "match_id", "left_semi"))
    report.stopped_early = False
    report.new_matches = new_count
    report.missing = missing
    return report


def load_single_match(
    store: TableStore,
    match_feed: DataFrame,
    match_events: DataFrame,
    match_id: int,
    competition_id: int = COMPETITION,
    season_id: int = SEASON_ID,
    event_type: str = EVENT_TYPE,
    matches_table: str = "matches",
    events_table: str = "events",
) -> EventLoadReport:
    """Store one match if it is in the feed and unseen; always process its events."""
    spark = match_feed.sparkSession
    ids = spark.createDataFrame([(match_id,)], "match_id bigint")
    events = match_events.filter(F.col("file_path").endswith(f"events/{match_id}.json"))
    report = load_match_events(store, events_table, events, event_type, ids)
    feed = earliest_per_key(
        matches_of(match_feed, competition_id, season_id).filter(F.col("match_id") == match_id),
        ["match_id"],
        "fetched_at",
    )
    known = stored_keys(store, matches_table, "match_id")
    fresh = feed if known is None else feed.join(known, "match_id", "left_anti")
    report.new_matches = append_documents(store, matches_table, fresh)
    return report


def stored_events(store: TableStore, events_table: str = "events") -> DataFrame:
    return loaded_event_view(store.read(events_table))


# -- snapshots -------------------------------------------------------------------------
FLAT_EVENT_COLUMNS = [
    "match_id", "id", "index", "period", "timestamp", "minute", "second", "type_id", "type_name",
    "possession", "possession_team_id", "possession_team_name", "play_pattern_name", "team_id",
    "team_name", "player_id", "player_name", "position_name", "location", "duration",
    "under_pressure", "shot_xg", "shot_end_location", "shot_outcome_name", "pass_recipient_id",
    "pass_length", "pass_end_location", "pass_outcome_name", "carry_end_location",
]


def flat_matches(match_feed: DataFrame, competition_id: int = COMPETITION, season_id: int = SEASON_ID) -> DataFrame:
    """A competition season's match records as one flat wide table (all records)."""
    docs = match_feed.filter(
        (F.col("competition.competition_id") == competition_id) & (F.col("season.season_id") == season_id)
    ).drop("source_file", "fetched_at")
    return flatten(docs)


def flat_events(
    match_feed: DataFrame,
    match_events: DataFrame,
    competition_id: int = COMPETITION,
    season_id: int = SEASON_ID,
    event_type: str | None = None,
) -> DataFrame:
    """Events of a competition season's matches as one flat table (repeats kept)."""
    matches = (
        match_feed.filter(
            (F.col("competition.competition_id") == competition_id) & (F.col("season.season_id") == season_id)
        )
        .select("match_id")
        .distinct()
    )
    events = with_match_id(match_events)
    if event_type is not None:
        events = events.filter(F.col("type.name") == event_type)
    events = events.join(matches, "match_id", "left_semi").drop("file_path", "fetched_at")
    flat = flatten(events)
    return flat.select(*[c for c in FLAT_EVENT_COLUMNS if c in flat.columns])


def snapshot(store: TableStore, table: str, docs: DataFrame) -> DataFrame:
    """Append documents without any id check and return the stored table."""
    append_documents(store, table, docs)
    return store.read(table)


# -- analyses over distinct events ----------------------------------------------------------
def _is(type_name: str) -> F.Column:
    return F.col("type.name") == type_name


def match_shot_xg_summary(events: DataFrame) -> DataFrame:
    shots = distinct_events(events).filter(_is("Shot"))
    goal = F.col("shot.outcome.name") == "Goal"
    g = shots.groupBy("match_id", F.col("team.id").alias("team_id")).agg(
        F.count(F.lit(1)).alias("shots"), F.count_if(goal).alias("goals"), F.sum("shot.xg").alias("xg")
    )
    return g.withColumn("goals_minus_xg", F.col("goals") - F.col("xg"))


def player_xg_vs_goals(events: DataFrame) -> DataFrame:
    shots = distinct_events(events).filter(_is("Shot") & F.col("player").isNotNull())
    goal = F.col("shot.outcome.name") == "Goal"
    g = shots.groupBy(F.col("player.id").alias("player_id")).agg(
        F.count(F.lit(1)).alias("shots"),
        F.count_if(goal).alias("goals"),
        F.sum("shot.xg").alias("xg"),
        F.countDistinct("match_id").alias("matches"),
    )
    return g.select("player_id", "shots", "goals", "xg", (F.col("goals") - F.col("xg")).alias("goals_minus_xg"), "matches")


def pass_completion_by_team(events: DataFrame) -> DataFrame:
    passes = distinct_events(events).filter(_is("Pass"))
    g = passes.groupBy("match_id", F.col("team.id").alias("team_id")).agg(
        F.count(F.lit(1)).alias("passes"), F.count_if(F.col("pass.outcome").isNull()).alias("completed")
    )
    return g.withColumn("completion_rate", ratio("completed", "passes"))


def pass_network_edges(events: DataFrame) -> DataFrame:
    done = distinct_events(events).filter(
        _is("Pass")
        & F.col("pass.outcome").isNull()
        & F.col("player").isNotNull()
        & F.col("pass.recipient").isNotNull()
    )
    return done.groupBy(
        "match_id",
        F.col("team.id").alias("team_id"),
        F.col("player.id").alias("passer_id"),
        F.col("pass.recipient.id").alias("recipient_id"),
    ).agg(F.count(F.lit(1)).alias("passes"), F.avg("pass.length").alias("mean_length"))


def _pagerank(pdf):
    import numpy as np
    import pandas as pd

    team = int(pdf["team_id"].iloc[0])
    nodes = np.unique(np.concatenate([pdf["passer_id"].to_numpy(), pdf["recipient_id"].to_numpy()]))
    pos = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for u, v, w in zip(pdf["passer_id"], pdf["recipient_id"], pdf["w"]):
        m[pos[u], pos[v]] += float(w)
    out = m.sum(axis=1)
    has_out = out > 0
    m[has_out] = m[has_out] / out[has_out, None]
    rank = np.full(n, 1.0 / n)
    for _ in range(10_000):
        nxt = (1 - PAGERANK_DAMPING) / n + PAGERANK_DAMPING * (rank @ m + rank[~has_out].sum() / n)
        done = np.abs(nxt - rank).sum() < 1e-14
        rank = nxt
        if done:
            break
    else:
        raise ValueError(f"the ranks of team {team} have not settled")
    return pd.DataFrame({"team_id": team, "player_id": nodes.astype("int64"), "rank": rank / rank.sum()})


PAGERANK_DAMPING = 0.85


def pass_network_rank(events: DataFrame) -> DataFrame:
    """PageRank of players in each team's completed-pass network.

    Edges are pass counts summed over all matches (a partial aggregation, so
    each team's network is at most squad-size squared edges whatever the
    number of passes); each team's network is then solved by power iteration
    in one pandas task per team.
    """
    edges = (
        pass_network_edges(events)
        .groupBy("team_id", "passer_id", "recipient_id")
        .agg(F.sum("passes").alias("w"))
    )
    return edges.groupBy("team_id").applyInPandas(_pagerank, "team_id bigint, player_id bigint, rank double")


def possession_summary(events: DataFrame) -> DataFrame:
    ev = distinct_events(events)
    g = ev.groupBy("match_id", F.col("possession_team.id").alias("team_id")).agg(
        F.countDistinct("possession").alias("possessions"), F.count(F.lit(1)).alias("events")
    )
    total = F.sum("events").over(Window.partitionBy("match_id"))
    return g.withColumn("event_share", ratio("events", total))


def event_file_integrity(events: DataFrame) -> DataFrame:
    """Per landed file: positions 1..n without gaps or repeats, plus foreign
    and repeated events.

    A file holds one match, so the sets of its ids and positions stay small.
    """
    n_distinct = lambda value: F.size(F.collect_set(value)).cast("bigint")
    pair = F.when(F.col("id").isNotNull() & F.col("index").isNotNull(), F.struct("id", "index"))
    per_file = events.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("rows"),
        n_distinct("id").alias("distinct_ids"),
        F.min("index").alias("min_index"),
        F.max("index").alias("max_index"),
        n_distinct("index").alias("distinct_indexes"),
        n_distinct(pair).alias("distinct_pairs"),
    )
    pairs = events.select("file_path", "id").distinct()
    files_per_id = pairs.groupBy("id").agg(F.count(F.lit(1)).alias("files"))
    shared = (
        pairs.join(files_per_id.filter(F.col("files") > 1), "id", "left_semi")
        .groupBy("file_path")
        .agg(F.count(F.lit(1)).alias("shared_ids"))
    )
    j = per_file.join(shared, "file_path", "left")
    return j.select(
        "file_path",
        match_id_from_path("file_path").alias("match_id"),
        "rows",
        "distinct_ids",
        "min_index",
        "max_index",
        "distinct_indexes",
        (F.col("rows") - F.col("distinct_pairs")).alias("repeated_rows"),
        F.coalesce(F.col("shared_ids"), F.lit(0)).cast("bigint").alias("shared_ids"),
        ((F.col("distinct_indexes") == F.col("max_index")) & (F.col("min_index") == 1)).alias("complete"),
    )


def missing_event_feeds(match_feed: DataFrame, match_events: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Feed matches whose event file never landed, with the last request status."""
    first = earliest_per_key(match_feed, ["match_id"], "fetched_at").select(
        "match_id",
        F.col("competition.competition_id").alias("competition_id"),
        F.col("season.season_id").alias("season_id"),
    )
    landed = match_events.select(match_id_from_path("file_path").alias("match_id")).distinct()
    missing = first.join(landed, "match_id", "left_anti").withColumn("path", feed_path_events("match_id"))
    requests = fetch_log.groupBy("path").agg(
        F.max_by("status_code", F.struct("requested_at", "request_id")).alias("last_status"),
        F.count(F.lit(1)).alias("attempts"),
    )
    j = missing.join(requests, "path", "left")
    return j.select(
        "match_id", "competition_id", "season_id", "last_status",
        F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
    )
