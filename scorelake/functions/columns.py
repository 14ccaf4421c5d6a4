"""Column-level building blocks.

All but ``normalized_name`` are native Spark expressions, so they stay inside
whole-stage code generation.  ``normalized_name`` needs Unicode normalization,
which Spark SQL lacks; it is an Arrow-batched pandas UDF and callers apply it to
distinct names only.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Default address bases for player photos and team logos.
PHOTO_BASE = "https://photos.example.test/players/"
LOGO_BASE = "https://logos.example.test/"
# Logo kinds stored per team, and the logo size segment of the address.
LOGO_KINDS = ("primary", "secondary", "alt")
LOGO_SIZE = "L"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def points_per_shot(zone: Column | str = "shot_zone_basic") -> Column:
    """Value of a shot from its court-zone name.

    3 when the zone name contains the character ``3`` (every three-point zone
    does), 2 for any other named zone, NULL for a NULL zone.  The value is the
    shot's worth, whether it was made or missed.
    """
    z = _col(zone)
    return (
        F.when(z.contains("3"), F.lit(3))
        .when(z.isNotNull(), F.lit(2))
        .cast("bigint")
    )


def photo_url(player_id: Column | str = "player_id", base: str = PHOTO_BASE) -> Column:
    """``{base}{player_id}.png``; NULL id gives NULL (``concat`` propagates it)."""
    return F.concat(F.lit(base), _col(player_id).cast("string"), F.lit(".png"))


def logo_url(
    team_id: Column | str = "id",
    kind: str = "primary",
    base: str = LOGO_BASE,
    size: str = LOGO_SIZE,
) -> Column:
    """``{base}{team_id}/{kind}/{size}/logo.svg``."""
    return F.concat(
        F.lit(base), _col(team_id).cast("string"), F.lit(f"/{kind}/{size}/logo.svg")
    )


def feed_path_events(match_id: Column | str = "match_id") -> Column:
    """Landing path of one match's event file: ``events/{match_id}.json``."""
    return F.concat(F.lit("events/"), _col(match_id).cast("string"), F.lit(".json"))


def feed_path_matches(
    competition_id: Column | str = "competition_id", season_id: Column | str = "season_id"
) -> Column:
    """Landing path of one competition season's match list."""
    return F.concat(
        F.lit("matches/"),
        _col(competition_id).cast("string"),
        F.lit("/"),
        _col(season_id).cast("string"),
        F.lit(".json"),
    )


def match_id_from_path(path: Column | str = "file_path") -> Column:
    """The match id in an event file path ``.../events/{match_id}.json``.

    An event's match is known only from the file that holds it.  A path of
    another shape gives NULL rather than an error.
    """
    digits = F.regexp_extract(_col(path), r"events/(\d+)\.json$", 1)
    return F.when(digits != "", digits).try_cast("bigint")


def location_to_struct(arr: Column | str = "location") -> Column:
    """``[x, y]`` becomes ``{x, y}``; any other length, or NULL, gives NULL."""
    a = _col(arr)
    return F.when(
        F.size(a) == 2,
        F.struct(F.get(a, 0).alias("x"), F.get(a, 1).alias("y")),
    )


def location_raw(arr: Column | str = "location") -> Column:
    """The list itself when it is not a two-element list, so nothing is lost."""
    a = _col(arr)
    return F.when(a.isNotNull() & (F.size(a) != 2), a)


def end_location_to_struct(arr: Column) -> Column:
    """``[x, y]`` or ``[x, y, z]`` becomes ``{x, y, z}`` (z NULL for two elements)."""
    return F.when(
        F.size(arr).isin(2, 3),
        F.struct(
            F.get(arr, 0).alias("x"), F.get(arr, 1).alias("y"), F.get(arr, 2).alias("z")
        ),
    )


def end_location_raw(arr: Column) -> Column:
    """The list when it has neither two nor three elements."""
    return F.when(arr.isNotNull() & ~F.size(arr).isin(2, 3), arr)


def ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double, NULL when the denominator is 0 or NULL."""
    n, d = _col(num), _col(den)
    return F.when(d != 0, n.cast("double") / d.cast("double"))


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Top-level names lower-cased with spaces replaced by ``_``.

    Raises when two columns collapse to the same name.
    """
    names = [c.replace(" ", "_").lower() for c in df.columns]
    if len(set(names)) != len(names):
        dupes = sorted({n for n in names if names.count(n) > 1})
        raise ValueError(f"column names collide after normalization: {dupes}")
    return df.toDF(*names)


def _fold_name(s: str | None) -> str | None:
    if s is None:
        return None
    return " ".join(unicodedata.normalize("NFC", s).split()).casefold()


@F.pandas_udf(StringType())
def _fold_names(names: pd.Series) -> pd.Series:
    return names.map(_fold_name, na_action="ignore")


def normalized_name(name: Column | str = "player_name") -> Column:
    """Name key: Unicode NFC, outer white space trimmed, inner runs collapsed,
    then case-folded.  Accents are kept, so 'Théo' and 'Theo' differ."""
    return _fold_names(_col(name))
