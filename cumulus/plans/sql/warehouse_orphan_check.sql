-- Child rows whose value no parent row has, link by link.
SELECT 'web_events' AS child_table, 'device_id' AS child_column, 'devices' AS parent_table, COUNT(*) AS rows_checked,
       COUNT(*) FILTER (device_id NOT IN (SELECT device_id FROM devices WHERE device_id IS NOT NULL)) AS orphan_rows,
       COUNT(DISTINCT device_id) FILTER (device_id NOT IN (SELECT device_id FROM devices WHERE device_id IS NOT NULL)) AS orphan_keys
FROM web_events WHERE device_id IS NOT NULL
UNION ALL
SELECT 'game_details' AS child_table, 'game_id' AS child_column, 'games' AS parent_table, COUNT(*) AS rows_checked,
       COUNT(*) FILTER (game_id NOT IN (SELECT game_id FROM games WHERE game_id IS NOT NULL)) AS orphan_rows,
       COUNT(DISTINCT game_id) FILTER (game_id NOT IN (SELECT game_id FROM games WHERE game_id IS NOT NULL)) AS orphan_keys
FROM game_details WHERE game_id IS NOT NULL
UNION ALL
SELECT 'game_details' AS child_table, 'team_id' AS child_column, 'teams' AS parent_table, COUNT(*) AS rows_checked,
       COUNT(*) FILTER (team_id NOT IN (SELECT team_id FROM teams WHERE team_id IS NOT NULL)) AS orphan_rows,
       COUNT(DISTINCT team_id) FILTER (team_id NOT IN (SELECT team_id FROM teams WHERE team_id IS NOT NULL)) AS orphan_keys
FROM game_details WHERE team_id IS NOT NULL
UNION ALL
SELECT 'games' AS child_table, 'home_team_id' AS child_column, 'teams' AS parent_table, COUNT(*) AS rows_checked,
       COUNT(*) FILTER (home_team_id NOT IN (SELECT team_id FROM teams WHERE team_id IS NOT NULL)) AS orphan_rows,
       COUNT(DISTINCT home_team_id) FILTER (home_team_id NOT IN (SELECT team_id FROM teams WHERE team_id IS NOT NULL)) AS orphan_keys
FROM games WHERE home_team_id IS NOT NULL
UNION ALL
SELECT 'games' AS child_table, 'visitor_team_id' AS child_column, 'teams' AS parent_table, COUNT(*) AS rows_checked,
       COUNT(*) FILTER (visitor_team_id NOT IN (SELECT team_id FROM teams WHERE team_id IS NOT NULL)) AS orphan_rows,
       COUNT(DISTINCT visitor_team_id) FILTER (visitor_team_id NOT IN (SELECT team_id FROM teams WHERE team_id IS NOT NULL)) AS orphan_keys
FROM games WHERE visitor_team_id IS NOT NULL
UNION ALL
SELECT 'match_details' AS child_table, 'match_id' AS child_column, 'matches' AS parent_table, COUNT(*) AS rows_checked,
       COUNT(*) FILTER (match_id NOT IN (SELECT match_id FROM matches WHERE match_id IS NOT NULL)) AS orphan_rows,
       COUNT(DISTINCT match_id) FILTER (match_id NOT IN (SELECT match_id FROM matches WHERE match_id IS NOT NULL)) AS orphan_keys
FROM match_details WHERE match_id IS NOT NULL
UNION ALL
SELECT 'medals_matches_players' AS child_table, 'match_id' AS child_column, 'matches' AS parent_table, COUNT(*) AS rows_checked,
       COUNT(*) FILTER (match_id NOT IN (SELECT match_id FROM matches WHERE match_id IS NOT NULL)) AS orphan_rows,
       COUNT(DISTINCT match_id) FILTER (match_id NOT IN (SELECT match_id FROM matches WHERE match_id IS NOT NULL)) AS orphan_keys
FROM medals_matches_players WHERE match_id IS NOT NULL
UNION ALL
SELECT 'medals_matches_players', 'match_id,player_gamertag', 'match_details', COUNT(*),
       COUNT(*) FILTER (NOT known), COUNT(DISTINCT (match_id, player_gamertag)) FILTER (NOT known)
FROM (
  SELECT match_id, player_gamertag,
         EXISTS (SELECT 1 FROM match_details d WHERE d.match_id = m.match_id AND d.player_gamertag = m.player_gamertag) AS known
  FROM medals_matches_players m WHERE match_id IS NOT NULL AND player_gamertag IS NOT NULL
)
