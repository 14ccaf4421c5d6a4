WITH cur AS (
  SELECT * FROM shot_chart
  QUALIFY row_number() OVER (PARTITION BY game_id, game_event_id ORDER BY fetched_at DESC) = 1
),
r AS (
  SELECT game_id, game_event_id, season, list_filter([
    CASE WHEN shot_made_flag IS NULL THEN 'missing_result' END,
    CASE WHEN shot_zone_basic IS NULL THEN 'missing_zone' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM player_bio_stats b WHERE b.player_id = cur.player_id AND b.season = cur.season) THEN 'unknown_player' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM team_list t WHERE t.id = cur.team_id) THEN 'unknown_team' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM cur
)
SELECT * FROM r WHERE len(reasons) > 0
