WITH cur AS (
  SELECT * FROM shot_chart
  QUALIFY row_number() OVER (PARTITION BY game_id, game_event_id ORDER BY fetched_at DESC) = 1
)
SELECT game_id, game_event_id, player_id, team_id, season, shot_zone_basic, loc_x, loc_y, shot_made_flag, fetched_at FROM cur
