-- Points by (player, team) and (player, season), games won by team.
WITH d AS (
  SELECT * FROM game_details
  QUALIFY row_number() OVER (PARTITION BY game_id, team_id, player_id ORDER BY pts DESC NULLS LAST) = 1
),
g AS (SELECT DISTINCT * FROM games),
w AS (
  SELECT d.player_id, d.team_id, g.season, d.pts, d.game_id,
         COALESCE((d.team_id = g.home_team_id AND g.home_team_wins = 1)
               OR (d.team_id = g.visitor_team_id AND g.home_team_wins = 0), false) AS won
  FROM d JOIN g USING (game_id)
),
gs AS (
  SELECT CASE GROUPING(player_id, team_id, season)
              WHEN 1 THEN 'player__team' WHEN 2 THEN 'player__season' ELSE 'team' END AS aggregation_level,
         player_id, team_id, season,
         SUM(pts)::DOUBLE AS total_points,
         CASE WHEN GROUPING(player_id, team_id, season) = 5
              THEN COUNT(DISTINCT CASE WHEN won THEN game_id END) END::BIGINT AS games_won
  FROM w
  GROUP BY GROUPING SETS ((player_id, team_id), (player_id, season), (team_id))
)
SELECT * FROM gs
