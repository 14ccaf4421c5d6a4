WITH shots AS (SELECT grid_type, game_id, game_event_id, player_id, player_name, team_id, team_name, period, minutes_remaining, seconds_remaining, event_type, action_type, shot_type, shot_zone_basic, shot_zone_area, shot_zone_range, shot_distance, loc_x, loc_y, shot_attempted_flag, shot_made_flag, game_date, htm, vtm, season, fetched_at, CAST(CASE WHEN shot_zone_basic LIKE '%3%' THEN 3 WHEN shot_zone_basic IS NOT NULL THEN 2 END AS BIGINT) AS points_per_shot
FROM shot_chart
WHERE season = '2023-24'
QUALIFY row_number() OVER (PARTITION BY player_id, team_id, period, minutes_remaining, seconds_remaining, loc_x, loc_y ORDER BY fetched_at, game_id, game_event_id) = 1
   OR player_id IS NULL OR team_id IS NULL OR period IS NULL OR minutes_remaining IS NULL
   OR seconds_remaining IS NULL OR loc_x IS NULL OR loc_y IS NULL),
players AS (
  SELECT * FROM player_bio_stats WHERE season = '2023-24'
  QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY fetched_at) = 1
),
photos AS (
  SELECT DISTINCT player_id, 'https://photos.example.test/players/' || CAST(player_id AS VARCHAR) || '.png' AS photo_url
  FROM player_bio_stats WHERE season = '2023-24'
),
logos AS (
  SELECT id, 'https://logos.example.test/' || CAST(id AS VARCHAR) || '/primary/L/logo.svg' AS primary_logo_url
  FROM team_list
),
joined AS (
  SELECT p.player_name, t.full_name AS team_name, s.shot_zone_basic, t.id AS tid, p.player_id, p.gp,
         s.shot_made_flag, s.points_per_shot, pp.photo_url, tl.primary_logo_url
  FROM shots s
  JOIN players p ON s.player_id = p.player_id
  LEFT JOIN photos pp ON pp.player_id = p.player_id
  JOIN team_list t ON t.id = s.team_id
  LEFT JOIN logos tl ON tl.id = t.id
),
grouped AS (
  SELECT player_name, shot_zone_basic, tid,
         CAST(count(*) AS BIGINT) AS shot_attempts,
         CAST(count_if(coalesce(shot_made_flag = 1, false)) AS BIGINT) AS shots_made,
         arg_min({'team_name': team_name, 'gp': gp, 'pps': points_per_shot, 'photo': photo_url, 'logo': primary_logo_url}, player_id) AS a
  FROM joined
  GROUP BY player_name, shot_zone_basic, tid
  HAVING count(*) > 20
),
report AS (
  SELECT player_name, a.team_name AS team_name, shot_zone_basic, a.gp AS games_played, shot_attempts, shots_made,
         shots_made / shot_attempts AS shooting_percentage, a.pps AS points_per_shot,
         a.photo AS player_photo, a.logo AS team_logo
  FROM grouped
),
zs AS (
  SELECT team_name, shot_zone_basic,
         CAST(sum(shot_attempts) AS BIGINT) AS attempts,
         CAST(sum(shots_made) AS BIGINT) AS made,
         sum(shots_made) / sum(shot_attempts) AS percentage,
         sum(shots_made * points_per_shot) / sum(shot_attempts) AS expected_points
  FROM report WHERE shot_zone_basic IS NOT NULL 
  GROUP BY team_name, shot_zone_basic
)
SELECT team_name, shot_zone_basic, attempts AS shot_attempts, made AS shots_made,
       percentage AS shooting_percentage, expected_points
FROM zs
