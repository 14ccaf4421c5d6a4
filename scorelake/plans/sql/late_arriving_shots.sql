SELECT DISTINCT game_id, game_event_id, fetched_at, season,
       CAST(floor((epoch_us(fetched_at) - CAST(date_diff('day', DATE '1970-01-01', strptime(game_date, '%Y%m%d')::DATE) AS BIGINT) * 86400000000) / 86400000000) AS BIGINT) AS days_late
FROM shot_chart
WHERE floor((epoch_us(fetched_at) - CAST(date_diff('day', DATE '1970-01-01', strptime(game_date, '%Y%m%d')::DATE) AS BIGINT) * 86400000000) / 86400000000) > 3
