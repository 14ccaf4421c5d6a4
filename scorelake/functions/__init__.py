"""Column expressions shared by the jobs (all JVM-side except name folding)."""

from scorelake.functions.columns import (
    end_location_raw,
    end_location_to_struct,
    feed_path_events,
    feed_path_matches,
    location_raw,
    location_to_struct,
    logo_url,
    match_id_from_path,
    normalize_column_names,
    normalized_name,
    photo_url,
    points_per_shot,
    ratio,
)

__all__ = [
    "end_location_raw",
    "end_location_to_struct",
    "feed_path_events",
    "feed_path_matches",
    "location_raw",
    "location_to_struct",
    "logo_url",
    "match_id_from_path",
    "normalize_column_names",
    "normalized_name",
    "photo_url",
    "points_per_shot",
    "ratio",
]
