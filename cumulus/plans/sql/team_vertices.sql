-- One vertex per team from its latest load; properties as a text map.
WITH t AS (SELECT * FROM teams QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY updated_at DESC) = 1)
SELECT team_id AS identifier, 'team' AS type,
       MAP(['abbreviation', 'nickname', 'city', 'arena', 'year_founded'],
           [abbreviation, nickname, city, arena, year_founded::VARCHAR]) AS properties
FROM t
