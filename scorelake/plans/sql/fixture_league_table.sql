WITH f AS (
  SELECT r.fixture.id AS fid, r.league.season AS season, r.teams.home.id AS h, r.teams.away.id AS a,
         r.goals.home AS hg, r.goals.away AS ag
  FROM (SELECT response_id, unnest(response) AS r FROM fixture_responses)
  WHERE r.fixture.status.short = 'FT'
  QUALIFY row_number() OVER (PARTITION BY r.fixture.id ORDER BY response_id) = 1
),
s AS (SELECT season, h AS team_id, hg AS gf, ag AS ga FROM f UNION ALL SELECT season, a, ag, hg FROM f)
SELECT season, team_id, CAST(count(*) AS BIGINT) AS played, CAST(count_if(gf > ga) AS BIGINT) AS wins,
       CAST(count_if(gf = ga) AS BIGINT) AS draws, CAST(count_if(gf < ga) AS BIGINT) AS losses,
       CAST(sum(gf) AS BIGINT) AS goals_for, CAST(sum(ga) AS BIGINT) AS goals_against,
       CAST(3 * count_if(gf > ga) + count_if(gf = ga) AS BIGINT) AS points
FROM s GROUP BY season, team_id
