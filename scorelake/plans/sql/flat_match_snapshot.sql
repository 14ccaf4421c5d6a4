SELECT match_id, match_date, kick_off,
  "competition"."competition_id" AS competition_competition_id, "competition"."country_name" AS competition_country_name,
  "competition"."competition_name" AS competition_competition_name,
  "season"."season_id" AS season_season_id, "season"."season_name" AS season_season_name,
  home_team.home_team_id AS home_team_home_team_id, home_team.home_team_name AS home_team_home_team_name,
  home_team.home_team_gender AS home_team_home_team_gender, home_team.country.id AS home_team_country_id,
  home_team.country.name AS home_team_country_name,
  away_team.away_team_id AS away_team_away_team_id, away_team.away_team_name AS away_team_away_team_name,
  away_team.away_team_gender AS away_team_away_team_gender, away_team.country.id AS away_team_country_id,
  away_team.country.name AS away_team_country_name,
  home_score, away_score, match_status, last_updated, match_week,
  competition_stage.id AS competition_stage_id, competition_stage.name AS competition_stage_name,
  stadium.id AS stadium_id, stadium.name AS stadium_name, stadium.country.id AS stadium_country_id,
  stadium.country.name AS stadium_country_name, referee.id AS referee_id, referee.name AS referee_name
FROM match_feed WHERE "competition"."competition_id" = 43 AND "season"."season_id" = 106
