-- One row per (match, player) with match attributes and per-player medal sums.
WITH md AS (
  SELECT * FROM match_details
  QUALIFY row_number() OVER (PARTITION BY match_id, player_gamertag ORDER BY player_total_kills DESC NULLS LAST) = 1
),
me AS (
  SELECT match_id, player_gamertag, SUM(count)::BIGINT AS medal_count,
         SUM(CASE WHEN medal_name = 'Killing Spree' THEN count ELSE 0 END)::BIGINT AS killing_sprees
  FROM medals_matches_players GROUP BY 1, 2
)
SELECT md.match_id, md.player_gamertag, m.mapid, m.playlist_id, m.is_team_game,
       md.player_total_kills, md.player_total_deaths,
       COALESCE(me.medal_count, 0)::BIGINT AS medal_count, COALESCE(me.killing_sprees, 0)::BIGINT AS killing_sprees
FROM md JOIN matches m USING (match_id)
LEFT JOIN me USING (match_id, player_gamertag)
