-- Distinct games, players and teams.
SELECT 'game' AS type, COUNT(DISTINCT game_id)::BIGINT AS number_of_vertices FROM games
UNION ALL SELECT 'player', COUNT(DISTINCT player_id)::BIGINT FROM game_details
UNION ALL SELECT 'team', COUNT(DISTINCT team_id)::BIGINT FROM teams
