-- A player's place counts the players of the season with more.
WITH v AS (
  UNPIVOT (SELECT season, player_name, pts, reb, ast FROM player_seasons) ON pts, reb, ast INTO NAME statistic VALUE value
),
clean AS (SELECT * FROM v WHERE value IS NOT NULL AND NOT isnan(value)),
placed AS (
  SELECT c.season, c.statistic, c.player_name,
         1 + (SELECT COUNT(*) FROM clean o WHERE o.season = c.season AND o.statistic = c.statistic AND o.value > c.value) AS place, c.value
  FROM clean c
)
SELECT * FROM placed WHERE place <= 10
