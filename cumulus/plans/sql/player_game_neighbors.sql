-- Each player-player edge with its subject's games per point (0 points divide by 1).
WITH a AS (
  SELECT * FROM game_details
  QUALIFY row_number() OVER (PARTITION BY player_id, game_id ORDER BY pts DESC NULLS LAST) = 1
),
e AS (
  SELECT x.player_id AS s, y.player_id AS o,
         CASE WHEN x.team_abbreviation = y.team_abbreviation THEN 'shares_team' ELSE 'plays_against' END AS edge_type,
         COUNT(*)::BIGINT AS num_games, SUM(x.pts)::DOUBLE AS subject_points
  FROM a x JOIN a y ON x.game_id = y.game_id AND x.player_id > y.player_id
  GROUP BY 1, 2, 3
),
v AS (SELECT player_id, MAX(player_name) AS player_name, COUNT(*) AS n, SUM(pts) AS p FROM game_details GROUP BY 1)
SELECT e.s::VARCHAR AS subject_identifier, e.o::VARCHAR AS object_identifier, e.edge_type, v.player_name,
       v.n::DOUBLE / CASE WHEN v.p = 0 THEN 1 ELSE v.p END AS games_per_point,
       e.subject_points, e.num_games
FROM e JOIN v ON v.player_id = e.s
