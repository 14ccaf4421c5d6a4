WITH players AS (
  SELECT * FROM player_bio_stats WHERE season = '2023-24'
  QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY fetched_at) = 1
)
SELECT DISTINCT b.player_id, 'https://photos.example.test/players/' || CAST(b.player_id AS VARCHAR) || '.png' AS photo_url
FROM player_bio_stats b
WHERE b.season = '2023-24' AND b.player_id NOT IN (SELECT player_id FROM players WHERE gp < 10)
