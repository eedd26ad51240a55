-- Latest-season points over first-season points (0 divides by 1).
WITH ps AS (SELECT * FROM player_seasons WHERE season BETWEEN 1996 AND 2022)
SELECT player_name,
       arg_max_null(pts, season)::DOUBLE
         / CASE WHEN arg_min_null(pts, season) = 0 THEN 1 ELSE arg_min_null(pts, season)::DOUBLE END
         AS ratio_most_recent_to_first
FROM ps GROUP BY player_name
