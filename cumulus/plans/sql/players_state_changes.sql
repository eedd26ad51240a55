-- League status per player and season since the player's first season.
WITH ps AS (SELECT player_name, season FROM player_seasons WHERE season BETWEEN 1996 AND 2022),
f AS (SELECT player_name, MIN(season) AS first_season FROM ps GROUP BY 1),
s AS (SELECT player_name, first_season, unnest(generate_series(first_season, 2022)) AS season FROM f)
SELECT s.player_name, s.season::INT AS season,
  CASE WHEN s.season = s.first_season THEN 'New'
       WHEN p.season IS NOT NULL AND c.season IS NOT NULL THEN 'Continued Playing'
       WHEN p.season IS NOT NULL THEN 'Retired'
       WHEN c.season IS NOT NULL THEN 'Returned from Retirement'
       ELSE 'Stayed Retired' END AS player_state
FROM s
LEFT JOIN ps c ON c.player_name = s.player_name AND c.season = s.season
LEFT JOIN ps p ON p.player_name = s.player_name AND p.season = s.season - 1
