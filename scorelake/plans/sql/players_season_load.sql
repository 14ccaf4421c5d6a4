SELECT * FROM player_bio_stats WHERE season = '2023-24'
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY fetched_at) = 1 OR player_id IS NULL
