-- Monthly matches with their players, kills, deaths, medals and playing time.
WITH p AS (
  SELECT match_id, player_gamertag, COALESCE(MAX(player_total_kills), 0) AS kills, COALESCE(MAX(player_total_deaths), 0) AS deaths
  FROM match_details GROUP BY 1, 2
),
x AS (
  SELECT m.*, date_trunc('month', (completion_date AT TIME ZONE 'UTC')::DATE)::DATE AS month_start,
         (SELECT COUNT(*) FROM p WHERE p.match_id = m.match_id) AS appearances,
         (SELECT COALESCE(SUM(kills), 0) FROM p WHERE p.match_id = m.match_id) AS kills,
         (SELECT COALESCE(SUM(deaths), 0) FROM p WHERE p.match_id = m.match_id) AS deaths,
         (SELECT COALESCE(SUM("count"), 0) FROM medals_matches_players p WHERE p.match_id = m.match_id) AS medals,
         regexp_extract(match_duration, '^P(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+(?:\.[0-9]+)?)S)?)?$', ['d', 'h', 'm', 's']) AS t
  FROM matches m
)
SELECT month_start, game_mode, playlist_id, mapid, (SELECT MIN(map_name) FROM matches o WHERE o.mapid = x.mapid) AS map_name,
       COUNT(*) AS matches, SUM(appearances)::BIGINT AS appearances, SUM(kills)::BIGINT AS kills, SUM(deaths)::BIGINT AS deaths, SUM(medals)::BIGINT AS medals,
       SUM(COALESCE(TRY_CAST(t.d AS DOUBLE), 0) * 86400 + COALESCE(TRY_CAST(t.h AS DOUBLE), 0) * 3600
           + COALESCE(TRY_CAST(t.m AS DOUBLE), 0) * 60 + COALESCE(TRY_CAST(t.s AS DOUBLE), 0)) AS play_seconds
FROM x GROUP BY 1, 2, 3, 4
