-- Per cell: conversion, hits per user and tests against the blue control.
WITH u AS (
  SELECT user_id, COUNT(*) AS hits, bool_or(url = '/signup') AS converted,
         ('0x' || substr(md5('button_color_v3' || user_id::VARCHAR), 1, 8))::UBIGINT AS bucket
  FROM web_events WHERE user_id IS NOT NULL GROUP BY user_id
),
c AS (
  SELECT CASE WHEN bucket * 4 < 4294967296 THEN 'blue' WHEN bucket * 4 < 2 * 4294967296 THEN 'green'
              WHEN bucket * 4 < 3 * 4294967296 THEN 'red' ELSE 'orange' END AS cell,
         COUNT(*)::BIGINT AS units, COUNT(*) FILTER (WHERE converted)::BIGINT AS converted_units,
         AVG(hits)::DOUBLE AS mean_hits, VAR_SAMP(hits)::DOUBLE AS var_hits
  FROM u GROUP BY 1
),
k AS (SELECT * FROM c WHERE cell = 'blue')
SELECT c.cell, c.units, c.converted_units, c.converted_units::DOUBLE / c.units AS conversion_rate,
  CASE WHEN c.cell <> 'blue' THEN c.converted_units::DOUBLE / c.units - k.converted_units::DOUBLE / k.units END AS conversion_lift,
  CASE WHEN c.cell <> 'blue' THEN
    (c.converted_units::DOUBLE / c.units - k.converted_units::DOUBLE / k.units)
    / NULLIF(sqrt(((c.converted_units + k.converted_units)::DOUBLE / (c.units + k.units))
                  * (1 - (c.converted_units + k.converted_units)::DOUBLE / (c.units + k.units))
                  * (1.0 / c.units + 1.0 / k.units)), 0) END AS z_score,
  c.mean_hits, c.var_hits,
  CASE WHEN c.cell <> 'blue' THEN
    (c.mean_hits - k.mean_hits) / NULLIF(sqrt(c.var_hits / c.units + k.var_hits / k.units), 0) END AS welch_t
FROM c, k
