-- Map(s) played in the most matches.
WITH p AS (
  SELECT mapid, MAX(map_name) AS map_name, COUNT(DISTINCT match_id)::BIGINT AS num_matches FROM matches GROUP BY 1
)
SELECT * FROM p WHERE num_matches = (SELECT MAX(num_matches) FROM p)
