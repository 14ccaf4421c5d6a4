"""Result-set payloads: a header list plus positional rows of text cells.

A page of a result set lands as ``headers array<string>`` and ``row_set
array<array<string>>``.  Decoding explodes the rows (keeping each row's
position), pairs cells with headers by position and casts them.  Pairing
stops at the shorter of row and headers, so a short row gets NULL trailing
columns and an extra header is NULL on pages without it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Columns of the league game log, in payload order; later pages may add more.
GAME_LOG_HEADERS = [
    "SEASON_ID", "TEAM_ID", "TEAM_ABBREVIATION", "TEAM_NAME", "GAME_ID", "GAME_DATE", "MATCHUP", "WL",
    "MIN", "FGM", "FGA", "FG_PCT", "FG3M", "FG3A", "FG3_PCT", "FTM", "FTA", "PTS", "PLUS_MINUS",
]

# Cell types of the league game log; other headers stay text.
GAME_LOG_TYPES = {
    "team_id": "bigint",
    "min": "bigint",
    "fgm": "bigint",
    "fga": "bigint",
    "fg_pct": "double",
    "fg3m": "bigint",
    "fg3a": "bigint",
    "fg3_pct": "double",
    "ftm": "bigint",
    "fta": "bigint",
    "pts": "bigint",
    "plus_minus": "bigint",
    "video_available": "bigint",
}


def header_order(pages: DataFrame) -> list[str]:
    """Distinct header names across pages, in the order they appear.

    This reads only the header lists (one small row per header name), so the
    decoded schema follows the data while the rows stay distributed.
    """
    heads = (
        pages.select(F.posexplode("headers").alias("pos", "h"))
        .groupBy("h")
        .agg(F.min("pos").alias("pos"))
        .orderBy("pos", "h")
        .collect()
    )
    return [r["h"] for r in heads]


def exploded_rows(pages: DataFrame, carry: tuple[str, ...] = ("page_id", "season", "fetched_at")) -> DataFrame:
    """One row per inner row: ``carry`` columns, ``row_pos`` and a header-to-cell map."""
    rows = pages.select(*carry, "headers", F.posexplode("row_set").alias("row_pos", "cells"))
    n = F.least(F.size("headers"), F.size("cells"))
    return rows.select(
        *carry,
        F.col("row_pos").cast("bigint").alias("row_pos"),
        F.map_from_arrays(F.slice("headers", 1, n), F.slice("cells", 1, n)).alias("cell"),
    )


def decode_result_set(
    pages: DataFrame,
    types: Mapping[str, str] = GAME_LOG_TYPES,
    headers: list[str] | None = None,
    carry: tuple[str, ...] = ("page_id", "season", "fetched_at"),
    name: str | None = None,
) -> DataFrame:
    """Typed rows of a result set; column names are the headers lower-cased.

    ``name`` picks one of several result sets by ``result_set_name``.

    ``headers`` fixes the leading columns (a declared layout); headers found
    in the pages beyond those are appended in the order they appear.
    """
    if name is not None:
        pages = pages.filter(F.col("result_set_name") == name)
    found = header_order(pages)
    headers = list(headers or []) + [h for h in found if h not in set(headers or [])]
    rows = exploded_rows(pages, carry)
    cols = []
    for h in headers:
        column = h.lower()
        cell = F.try_element_at(F.col("cell"), F.lit(h))
        kind = types.get(column)
        cols.append((cell.try_cast(kind) if kind else cell).alias(column))
    return rows.select(*carry, "row_pos", *cols)
