-- Box-score keys with more than one row.
SELECT game_id, team_id, player_id, COUNT(*)::BIGINT AS row_count
FROM game_details GROUP BY ALL HAVING COUNT(*) > 1
