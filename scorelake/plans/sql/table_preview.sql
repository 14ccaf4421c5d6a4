SELECT * FROM team_list ORDER BY id LIMIT 10
