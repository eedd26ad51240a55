-- One vertex per player over all box-score rows as given.
SELECT player_id::VARCHAR AS identifier, 'player' AS type,
       json_object('player_name', MAX(player_name), 'number_of_games', COUNT(*),
                   'total_points', SUM(pts), 'teams', list(DISTINCT team_id ORDER BY team_id))::VARCHAR AS properties
FROM game_details GROUP BY player_id
