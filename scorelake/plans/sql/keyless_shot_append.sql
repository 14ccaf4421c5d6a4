SELECT game_id, game_event_id, player_id, team_id, period, minutes_remaining, seconds_remaining, shot_zone_basic,
       loc_x, loc_y, shot_made_flag, season, fetched_at, CAST(CASE WHEN shot_zone_basic LIKE '%3%' THEN 3 WHEN shot_zone_basic IS NOT NULL THEN 2 END AS BIGINT) AS points_per_shot
FROM shot_chart, range(2) AS copies(c) WHERE season = '2023-24'
