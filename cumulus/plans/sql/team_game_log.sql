-- Each side of each game with its players' best box-score row.
WITH g AS (SELECT DISTINCT * FROM games),
names AS (SELECT team_id, arg_max(nickname, updated_at) AS nickname FROM teams GROUP BY team_id),
sides AS (
  SELECT *, true AS is_home, home_team_id AS us, visitor_team_id AS them, pts_home AS points FROM g
  UNION ALL SELECT *, false, visitor_team_id, home_team_id, pts_away FROM g
),
p AS (SELECT game_id, team_id, player_id, MAX(stl) AS stl, MAX(blk) AS blk, MAX("to") AS tov, MAX(pf) AS pf FROM game_details GROUP BY ALL),
box AS (SELECT game_id, team_id, COUNT(*) AS n, SUM(stl::DOUBLE) AS stl, SUM(blk::DOUBLE) AS blk, SUM(tov::DOUBLE) AS tov, SUM(pf::DOUBLE) AS pf FROM p GROUP BY ALL)
SELECT s.game_id, is_home, us AS team_id, a.nickname AS team_name, them AS opponent_id, b.nickname AS opponent_name, season,
       game_date_est AS game_date, year(game_date_est)::INT AS game_year, points::DOUBLE AS points,
       home_team_wins = is_home::INT AS won, COALESCE(n, 0) AS num_players, stl AS steals, blk AS blocks, tov AS turnovers, pf AS fouls
FROM sides s LEFT JOIN names a ON a.team_id = us LEFT JOIN names b ON b.team_id = them
LEFT JOIN box ON box.game_id = s.game_id AND box.team_id = us
