WITH dec AS (
  SELECT page_id, fetched_at, season AS page_season, row_pos,
    CASE WHEN list_position(headers, 'SEASON_ID') <= least(len(headers), len(cells)) THEN cells[list_position(headers, 'SEASON_ID')] END AS season_id,
    TRY_CAST(CASE WHEN list_position(headers, 'TEAM_ID') <= least(len(headers), len(cells)) THEN cells[list_position(headers, 'TEAM_ID')] END AS BIGINT) AS team_id,
    CASE WHEN list_position(headers, 'TEAM_ABBREVIATION') <= least(len(headers), len(cells)) THEN cells[list_position(headers, 'TEAM_ABBREVIATION')] END AS team_abbreviation,
    CASE WHEN list_position(headers, 'TEAM_NAME') <= least(len(headers), len(cells)) THEN cells[list_position(headers, 'TEAM_NAME')] END AS team_name,
    CASE WHEN list_position(headers, 'GAME_ID') <= least(len(headers), len(cells)) THEN cells[list_position(headers, 'GAME_ID')] END AS game_id,
    CASE WHEN list_position(headers, 'GAME_DATE') <= least(len(headers), len(cells)) THEN cells[list_position(headers, 'GAME_DATE')] END AS game_date,
    CASE WHEN list_position(headers, 'MATCHUP') <= least(len(headers), len(cells)) THEN cells[list_position(headers, 'MATCHUP')] END AS matchup,
    CASE WHEN list_position(headers, 'WL') <= least(len(headers), len(cells)) THEN cells[list_position(headers, 'WL')] END AS wl,
    TRY_CAST(CASE WHEN list_position(headers, 'MIN') <= least(len(headers), len(cells)) THEN cells[list_position(headers, 'MIN')] END AS BIGINT) AS min,
    TRY_CAST(CASE WHEN list_position(headers, 'FGM') <= least(len(headers), len(cells)) THEN cells[list_position(headers, 'FGM')] END AS BIGINT) AS fgm,
    TRY_CAST(CASE WHEN list_position(headers, 'FGA') <= least(len(headers), len(cells)) THEN cells[list_position(headers, 'FGA')] END AS BIGINT) AS fga,
    TRY_CAST(CASE WHEN list_position(headers, 'FG_PCT') <= least(len(headers), len(cells)) THEN cells[list_position(headers, 'FG_PCT')] END AS DOUBLE) AS fg_pct,
    TRY_CAST(CASE WHEN list_position(headers, 'FG3M') <= least(len(headers), len(cells)) THEN cells[list_position(headers, 'FG3M')] END AS BIGINT) AS fg3m,
    TRY_CAST(CASE WHEN list_position(headers, 'FG3A') <= least(len(headers), len(cells)) THEN cells[list_position(headers, 'FG3A')] END AS BIGINT) AS fg3a,
    TRY_CAST(CASE WHEN list_position(headers, 'FG3_PCT') <= least(len(headers), len(cells)) THEN cells[list_position(headers, 'FG3_PCT')] END AS DOUBLE) AS fg3_pct,
    TRY_CAST(CASE WHEN list_position(headers, 'FTM') <= least(len(headers), len(cells)) THEN cells[list_position(headers, 'FTM')] END AS BIGINT) AS ftm,
    TRY_CAST(CASE WHEN list_position(headers, 'FTA') <= least(len(headers), len(cells)) THEN cells[list_position(headers, 'FTA')] END AS BIGINT) AS fta,
    TRY_CAST(CASE WHEN list_position(headers, 'PTS') <= least(len(headers), len(cells)) THEN cells[list_position(headers, 'PTS')] END AS BIGINT) AS pts,
    TRY_CAST(CASE WHEN list_position(headers, 'PLUS_MINUS') <= least(len(headers), len(cells)) THEN cells[list_position(headers, 'PLUS_MINUS')] END AS BIGINT) AS plus_minus,
    TRY_CAST(CASE WHEN list_position(headers, 'VIDEO_AVAILABLE') <= least(len(headers), len(cells)) THEN cells[list_position(headers, 'VIDEO_AVAILABLE')] END AS BIGINT) AS video_available
  FROM (SELECT page_id, fetched_at, season, headers, unnest(row_set) AS cells,
               CAST(generate_subscripts(row_set, 1) - 1 AS BIGINT) AS row_pos
        FROM game_log_pages)
)
SELECT season_id, team_id, team_abbreviation, team_name, game_id, game_date, matchup, wl, min, fgm, fga, fg_pct, fg3m, fg3a, fg3_pct, ftm, fta, pts, plus_minus, video_available FROM dec WHERE page_season = '2023-24'
QUALIFY row_number() OVER (PARTITION BY game_id, team_id ORDER BY fetched_at, page_id, row_pos) = 1
     OR game_id IS NULL OR team_id IS NULL
