SELECT DISTINCT 'events' AS feed, CAST(match_id AS VARCHAR) AS request_key,
       'events/' || CAST(match_id AS VARCHAR) || '.json' AS path FROM match_feed
UNION ALL
SELECT DISTINCT 'matches', CAST(c AS VARCHAR) || '/' || CAST(s AS VARCHAR), 'matches/' || CAST(c AS VARCHAR) || '/' || CAST(s AS VARCHAR) || '.json'
FROM (SELECT "competition"."competition_id" AS c, "season"."season_id" AS s FROM match_feed)
