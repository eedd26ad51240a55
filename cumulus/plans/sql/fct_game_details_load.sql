-- The box-score fact table, one row per (game, team, player).
WITH d AS (
  SELECT * FROM game_details
  QUALIFY row_number() OVER (PARTITION BY game_id, team_id, player_id ORDER BY pts DESC NULLS LAST) = 1
),
g AS (SELECT DISTINCT * FROM games)
SELECT d.game_id AS dim_game_id, g.game_date_est AS dim_game_date, g.season AS dim_season,
       d.team_id AS dim_team_id, d.player_id AS dim_player_id, d.player_name AS dim_player_name,
       d.start_position AS dim_start_position,
       COALESCE(d.team_id = g.home_team_id, false) AS dim_is_playing_at_home,
       COALESCE(strpos(d.comment, 'DNP') > 0, false) AS dim_did_not_play,
       COALESCE(strpos(d.comment, 'DND') > 0, false) AS dim_did_not_dress,
       COALESCE(strpos(d.comment, 'NWT') > 0, false) AS dim_not_with_team,
       CASE WHEN strpos(d.min, ':') > 0
            THEN TRY_CAST(split_part(d.min, ':', 1) AS DOUBLE) + TRY_CAST(split_part(d.min, ':', 2) AS DOUBLE) / 60
            ELSE TRY_CAST(d.min AS DOUBLE) END AS m_minutes,
       round(d.fgm)::INT AS m_fgm, round(d.fga)::INT AS m_fga, round(d.fg3m)::INT AS m_fg3m,
       round(d.fg3a)::INT AS m_fg3a, round(d.ftm)::INT AS m_ftm, round(d.fta)::INT AS m_fta,
       round(d.oreb)::INT AS m_oreb, round(d.dreb)::INT AS m_dreb, round(d.reb)::INT AS m_reb,
       round(d.ast)::INT AS m_ast, round(d.stl)::INT AS m_stl, round(d.blk)::INT AS m_blk,
       round(d."to")::INT AS m_turnovers, round(d.pf)::INT AS m_pf, round(d.pts)::INT AS m_pts,
       round(d.plus_minus)::INT AS m_plus_minus
FROM d JOIN g USING (game_id)
