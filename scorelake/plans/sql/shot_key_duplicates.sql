SELECT player_id, team_id, period, minutes_remaining, seconds_remaining, loc_x, loc_y, CAST(count(*) AS BIGINT) AS row_count
FROM shot_chart GROUP BY player_id, team_id, period, minutes_remaining, seconds_remaining, loc_x, loc_y HAVING count(*) > 1
