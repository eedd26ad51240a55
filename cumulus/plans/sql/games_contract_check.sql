-- Violations of the games table's key, not-null, domain and consistency rules.
SELECT 'primary_key' AS check_name, 'game_id' AS column_name,
       (SELECT COUNT(*) FROM (SELECT game_id FROM games WHERE game_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))::BIGINT AS violations
UNION ALL SELECT 'not_null', 'game_id', COUNT(*) FILTER (WHERE game_id IS NULL)::BIGINT FROM games
UNION ALL SELECT 'not_null', 'game_date_est', COUNT(*) FILTER (WHERE game_date_est IS NULL)::BIGINT FROM games
UNION ALL SELECT 'not_null', 'season', COUNT(*) FILTER (WHERE season IS NULL)::BIGINT FROM games
UNION ALL SELECT 'not_null', 'home_team_id', COUNT(*) FILTER (WHERE home_team_id IS NULL)::BIGINT FROM games
UNION ALL SELECT 'not_null', 'visitor_team_id', COUNT(*) FILTER (WHERE visitor_team_id IS NULL)::BIGINT FROM games
UNION ALL SELECT 'domain', 'game_status_text',
  COUNT(*) FILTER (WHERE game_status_text IS NULL OR game_status_text NOT IN ('Final', 'Final/OT', 'PPD'))::BIGINT FROM games
UNION ALL SELECT 'domain', 'home_team_wins', COUNT(*) FILTER (WHERE home_team_wins NOT IN (0, 1))::BIGINT FROM games
UNION ALL SELECT 'consistency', 'team_id_home',
  COUNT(*) FILTER (WHERE team_id_home IS NULL OR home_team_id IS NULL OR team_id_home <> home_team_id)::BIGINT FROM games
