-- One plays_in edge per (player, game), from that pair's best-scoring row.
WITH a AS (
  SELECT * FROM game_details
  QUALIFY row_number() OVER (PARTITION BY player_id, game_id ORDER BY pts DESC NULLS LAST) = 1
)
SELECT player_id::VARCHAR AS subject_identifier, 'player' AS subject_type,
       game_id::VARCHAR AS object_identifier, 'game' AS object_type, 'plays_in' AS edge_type,
       json_object('start_position', start_position, 'pts', pts, 'team_id', team_id,
                   'team_abbreviation', team_abbreviation)::VARCHAR AS properties
FROM a
