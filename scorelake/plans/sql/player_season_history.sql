WITH f AS (
  SELECT DISTINCT ON (player_id, season, fetched_at) *,
         CAST(COLUMNS(* EXCLUDE (player_id, season, fetched_at)) AS VARCHAR) AS "t_\0"
  FROM player_bio_stats
),
h AS (
  SELECT player_id, season, fetched_at, player_name, team_id, gp, pts, reb, ast, usg_pct, ts_pct,
         to_json(struct_pack(t_player_name, t_team_id, t_team_abbreviation, t_age, t_player_height, t_player_height_inches, t_player_weight,
           t_college, t_country, t_draft_year, t_draft_round, t_draft_number, t_gp, t_pts, t_reb, t_ast, t_net_rating, t_oreb_pct,
           t_dreb_pct, t_usg_pct, t_ts_pct, t_ast_pct)) AS content
  FROM f
),
v AS (
  SELECT * FROM h
  QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY player_id, season ORDER BY fetched_at)
)
SELECT player_id, season, fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to, lead(fetched_at) OVER w IS NULL AS is_current,
       player_name, team_id, gp, pts, reb, ast, usg_pct, ts_pct
FROM v WINDOW w AS (PARTITION BY player_id, season ORDER BY fetched_at)
