-- Most wins in any 90 consecutive games per team.
WITH g AS (SELECT DISTINCT * FROM games),
t AS (
  SELECT home_team_id AS team_id, game_date_est, game_id, COALESCE(home_team_wins = 1, false) AS won FROM g
  UNION ALL
  SELECT visitor_team_id, game_date_est, game_id, COALESCE(home_team_wins = 0, false) FROM g
)
SELECT team_id,
       MAX(w)::INT AS max_wins_90
FROM (
  SELECT team_id, SUM(won::INT) OVER (PARTITION BY team_id ORDER BY game_date_est, game_id
                                      ROWS BETWEEN 89 PRECEDING AND CURRENT ROW) AS w
  FROM t
) GROUP BY team_id
