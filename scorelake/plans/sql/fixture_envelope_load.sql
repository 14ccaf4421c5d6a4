SELECT response_id, "parameters"."team" AS request_team, "parameters"."season" AS request_season,
       r.fixture.id AS fixture_id, r.fixture.date AS fixture_date, r.fixture.venue.name AS venue_name,
       r.fixture.status.short AS status_short, r.fixture.status.elapsed AS elapsed, r.league.round AS league_round,
       r.teams.home.id AS home_id, r.teams.home.name AS home_name, r.teams.home.winner AS home_winner,
       r.teams.away.id AS away_id, r.teams.away.name AS away_name, r.teams.away.winner AS away_winner,
       r.goals.home AS home_goals, r.goals.away AS away_goals
FROM (SELECT response_id, "parameters", unnest(response) AS r FROM fixture_responses)
