WITH m AS (
  SELECT DISTINCT match_id FROM match_feed WHERE "competition"."competition_id" = 43 AND "season"."season_id" = 106
)
SELECT TRY_CAST(NULLIF(regexp_extract(file_path, 'events/(\d+)\.json$', 1), '') AS BIGINT) AS match_id, id, "index", period, "timestamp", minute, second, "type".id AS type_id, "type".name AS type_name,
       possession, possession_team.id AS possession_team_id, possession_team.name AS possession_team_name,
       play_pattern.name AS play_pattern_name, team.id AS team_id, team.name AS team_name, player.id AS player_id,
       player.name AS player_name, position.name AS position_name, location, duration, under_pressure,
       "shot".xg AS shot_xg, "shot".end_location AS shot_end_location, "shot".outcome.name AS shot_outcome_name,
       "pass".recipient.id AS pass_recipient_id, "pass".length AS pass_length, "pass".end_location AS pass_end_location,
       "pass".outcome.name AS pass_outcome_name, carry.end_location AS carry_end_location
FROM match_events WHERE TRY_CAST(NULLIF(regexp_extract(file_path, 'events/(\d+)\.json$', 1), '') AS BIGINT) IN (SELECT match_id FROM m)
