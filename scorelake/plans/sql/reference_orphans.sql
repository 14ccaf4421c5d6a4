SELECT 'shot_chart' AS child_table, 'player_id' AS child_column, 'player_bio_stats' AS parent_table, 'player_id' AS parent_column,
       player_id AS value, CAST(count(*) AS BIGINT) AS row_count
FROM shot_chart WHERE player_id IS NOT NULL AND player_id NOT IN (SELECT player_id FROM player_bio_stats WHERE player_id IS NOT NULL)
GROUP BY player_id
UNION ALL
SELECT 'shot_chart', 'team_id', 'team_list', 'id', team_id, CAST(count(*) AS BIGINT)
FROM shot_chart WHERE team_id IS NOT NULL AND team_id NOT IN (SELECT id FROM team_list)
GROUP BY team_id
UNION ALL
SELECT 'player_bio_stats', 'team_id', 'team_list', 'id', team_id, CAST(count(*) AS BIGINT)
FROM player_bio_stats WHERE team_id IS NOT NULL AND team_id NOT IN (SELECT id FROM team_list)
GROUP BY team_id
