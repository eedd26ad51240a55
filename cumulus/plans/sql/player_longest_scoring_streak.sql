-- Longest run of consecutive games over 10 points per player.
WITH d AS (
  SELECT * FROM game_details
  QUALIFY row_number() OVER (PARTITION BY game_id, player_id ORDER BY pts DESC NULLS LAST) = 1
),
g AS (SELECT DISTINCT game_id, game_date_est FROM games),
s AS (
  SELECT d.player_id, g.game_date_est, d.game_id, COALESCE(d.pts > 10, false) AS ok,
         row_number() OVER (PARTITION BY d.player_id ORDER BY g.game_date_est, d.game_id) AS rn
  FROM d JOIN g USING (game_id)
),
r AS (
  SELECT player_id, ok,
         rn - row_number() OVER (PARTITION BY player_id, ok ORDER BY rn) AS grp
  FROM s
)
SELECT player_id,
       COALESCE(MAX(CASE WHEN ok THEN n END), 0)::INT AS longest_streak
FROM (SELECT player_id, ok, grp, COUNT(*) AS n FROM r GROUP BY ALL)
GROUP BY player_id
