-- Player(s) with the highest mean kills per match.
WITH md AS (
  SELECT * FROM match_details
  QUALIFY row_number() OVER (PARTITION BY match_id, player_gamertag ORDER BY player_total_kills DESC NULLS LAST) = 1
),
p AS (
  SELECT player_gamertag, AVG(player_total_kills)::DOUBLE AS avg_kills, COUNT(player_total_kills)::BIGINT AS num_matches
  FROM md GROUP BY 1 HAVING COUNT(player_total_kills) > 0
)
SELECT * FROM p WHERE avg_kills = (SELECT MAX(avg_kills) FROM p)
