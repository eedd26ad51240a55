-- Map(s) with the most Killing Spree medals.
WITH p AS (
  SELECT m.mapid, SUM(x.count)::BIGINT AS killing_spree_medals
  FROM medals_matches_players x JOIN matches m USING (match_id)
  WHERE x.medal_name = 'Killing Spree'
  GROUP BY 1
)
SELECT * FROM p WHERE killing_spree_medals = (SELECT MAX(killing_spree_medals) FROM p)
