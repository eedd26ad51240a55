-- Season rows held by the 2022 cumulative snapshot.
SELECT player_name, season, pts, ast, reb, weight
FROM player_seasons WHERE season BETWEEN 1996 AND 2022
