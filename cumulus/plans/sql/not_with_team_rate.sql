-- Games, points and not-with-team share per player name and home flag.
WITH d AS (
  SELECT * FROM game_details
  QUALIFY row_number() OVER (PARTITION BY game_id, team_id, player_id ORDER BY pts DESC NULLS LAST) = 1
),
g AS (SELECT DISTINCT * FROM games),
f AS (
  SELECT d.player_name, COALESCE(d.team_id = g.home_team_id, false) AS home,
         COALESCE(strpos(d.comment, 'NWT') > 0, false) AS nwt, round(d.pts)::INT AS pts
  FROM d JOIN g USING (game_id)
)
SELECT player_name AS dim_player_name, home AS dim_is_playing_at_home,
       COUNT(*)::BIGINT AS num_games, SUM(pts)::BIGINT AS total_points,
       COUNT(*) FILTER (WHERE nwt)::BIGINT AS bailed_num,
       (COUNT(*) FILTER (WHERE nwt))::DOUBLE / COUNT(*) AS bail_pct
FROM f GROUP BY 1, 2
