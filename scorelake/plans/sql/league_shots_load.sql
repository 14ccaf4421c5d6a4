SELECT grid_type, game_id, game_event_id, player_id, player_name, team_id, team_name, period, minutes_remaining, seconds_remaining, event_type, action_type, shot_type, shot_zone_basic, shot_zone_area, shot_zone_range, shot_distance, loc_x, loc_y, shot_attempted_flag, shot_made_flag, game_date, htm, vtm, season, fetched_at, CAST(CASE WHEN shot_zone_basic LIKE '%3%' THEN 3 WHEN shot_zone_basic IS NOT NULL THEN 2 END AS BIGINT) AS points_per_shot
FROM shot_chart
WHERE season = '2023-24'
QUALIFY row_number() OVER (PARTITION BY player_id, team_id, period, minutes_remaining, seconds_remaining, loc_x, loc_y ORDER BY fetched_at, game_id, game_event_id) = 1
   OR player_id IS NULL OR team_id IS NULL OR period IS NULL OR minutes_remaining IS NULL
   OR seconds_remaining IS NULL OR loc_x IS NULL OR loc_y IS NULL
