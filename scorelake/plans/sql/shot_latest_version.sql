WITH cur AS (
  SELECT * FROM shot_chart
  QUALIFY row_number() OVER (PARTITION BY game_id, game_event_id ORDER BY fetched_at DESC) = 1
)
SELECT game_id, game_event_id, player_id, team_id, period, minutes_remaining, seconds_remaining, event_type, shot_type,
       shot_zone_basic, loc_x, loc_y, shot_made_flag, season, fetched_at
FROM cur
