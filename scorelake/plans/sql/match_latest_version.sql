SELECT match_id, "competition"."competition_id" AS competition_id, "season"."season_id" AS season_id, match_date,
       "home_team"."home_team_name" AS home_team_name, "away_team"."away_team_name" AS away_team_name,
       home_score, away_score, match_status, last_updated
FROM match_feed QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY last_updated DESC) = 1
