SELECT id, full_name, abbreviation, nickname, city, state, year_founded FROM team_list QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1
