-- Box scores with the class that the player's history gives for the season before.
WITH ps AS (SELECT * FROM player_seasons WHERE season BETWEEN 1996 AND 2021),
b AS (
  SELECT d.game_id, d.team_id, d.player_id, MIN(trim(d.player_name, ' ')) AS player_name, MIN(g.season) AS season,
         MAX(CASE WHEN NOT isnan(d.pts) THEN d.pts END) AS pts
  FROM game_details d JOIN (SELECT DISTINCT game_id, season FROM games) g ON g.game_id = d.game_id
  GROUP BY 1, 2, 3
),
s AS (
  SELECT b.*, (SELECT arg_max_null(p.pts, p.season) FROM ps p WHERE p.player_name = b.player_name AND p.season < b.season) AS last_pts,
         (SELECT MAX(p.season) FROM ps p WHERE p.player_name = b.player_name AND p.season < b.season) AS last_season
  FROM b
)
SELECT game_id, team_id, player_id, player_name, season, pts,
       CASE WHEN last_season IS NOT NULL AND season <= 2022 THEN CASE WHEN last_pts > 20 THEN 'star' WHEN last_pts > 15 THEN 'good' WHEN last_pts > 10 THEN 'average' ELSE 'bad' END END AS scoring_class,
       CASE WHEN season <= 2022 THEN last_season = season - 1 END AS was_active
FROM s
