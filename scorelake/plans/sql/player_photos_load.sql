SELECT DISTINCT player_id, 'https://photos.example.test/players/' || CAST(player_id AS VARCHAR) || '.png' AS photo_url
FROM player_bio_stats WHERE season = '2023-24'
