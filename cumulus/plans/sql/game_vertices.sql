-- One vertex per game with both scores and the winner.
SELECT DISTINCT game_id::VARCHAR AS identifier, 'game' AS type,
       json_object('pts_home', pts_home, 'pts_away', pts_away,
                   'winning_team', CASE WHEN home_team_wins = 1 THEN home_team_id ELSE visitor_team_id END)::VARCHAR AS properties
FROM games
