-- Every players snapshot, each computed from the season rows up to it.
WITH ps AS (SELECT * FROM player_seasons WHERE season BETWEEN 1996 AND 2022),
f AS (SELECT player_name, MIN(season) AS first_season FROM ps GROUP BY 1),
s AS (SELECT player_name, unnest(generate_series(first_season, 2022)) AS current_season FROM f),
x AS (
  SELECT s.player_name, s.current_season,
    (SELECT arg_max(height, season) FROM ps WHERE ps.player_name = s.player_name AND ps.season <= s.current_season AND height IS NOT NULL) AS height,
    (SELECT arg_max(college, season) FROM ps WHERE ps.player_name = s.player_name AND ps.season <= s.current_season AND college IS NOT NULL) AS college,
    (SELECT arg_max(country, season) FROM ps WHERE ps.player_name = s.player_name AND ps.season <= s.current_season AND country IS NOT NULL) AS country,
    (SELECT arg_max(draft_year, season) FROM ps WHERE ps.player_name = s.player_name AND ps.season <= s.current_season AND draft_year IS NOT NULL) AS draft_year,
    (SELECT arg_max(draft_round, season) FROM ps WHERE ps.player_name = s.player_name AND ps.season <= s.current_season AND draft_round IS NOT NULL) AS draft_round,
    (SELECT arg_max(draft_number, season) FROM ps WHERE ps.player_name = s.player_name AND ps.season <= s.current_season AND draft_number IS NOT NULL) AS draft_number,
    (SELECT list({'season': season, 'pts': pts, 'ast': ast, 'reb': reb, 'weight': weight} ORDER BY season)
       FROM ps WHERE ps.player_name = s.player_name AND ps.season <= s.current_season) AS seasons,
    (SELECT arg_max_null(pts, season) FROM ps WHERE ps.player_name = s.player_name AND ps.season <= s.current_season) AS last_pts,
    (SELECT MAX(season) FROM ps WHERE ps.player_name = s.player_name AND ps.season <= s.current_season) AS last_season
  FROM s
),
snaps AS (
  SELECT player_name, height, college, country, draft_year, draft_round, draft_number, seasons,
         CASE WHEN last_pts > 20 THEN 'star' WHEN last_pts > 15 THEN 'good' WHEN last_pts > 10 THEN 'average' ELSE 'bad' END AS scoring_class,
         (current_season - last_season)::INT AS years_since_last_active,
         last_season = current_season AS is_active,
         current_season::INT AS current_season
  FROM x
)
SELECT * FROM snaps
