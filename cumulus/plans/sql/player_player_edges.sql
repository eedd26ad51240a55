-- Pairs of players in the same game, typed by team, aggregated over games.
WITH a AS (
  SELECT * FROM game_details
  QUALIFY row_number() OVER (PARTITION BY player_id, game_id ORDER BY pts DESC NULLS LAST) = 1
)
SELECT x.player_id::VARCHAR AS subject_identifier, 'player' AS subject_type,
       y.player_id::VARCHAR AS object_identifier, 'player' AS object_type,
       CASE WHEN x.team_abbreviation = y.team_abbreviation THEN 'shares_team' ELSE 'plays_against' END AS edge_type,
       COUNT(*)::BIGINT AS num_games,
       SUM(x.pts)::DOUBLE AS subject_points, SUM(y.pts)::DOUBLE AS object_points
FROM a x JOIN a y ON x.game_id = y.game_id AND x.player_id > y.player_id
GROUP BY 1, 2, 3, 4, 5
