-- Best single-game points per player name (the greatest name of each player id).
WITH v AS (SELECT player_id, MAX(player_name) AS player_name FROM game_details GROUP BY 1)
SELECT v.player_name, round(MAX(gd.pts))::INT AS max_points
FROM v JOIN game_details gd USING (player_id)
GROUP BY 1
