-- Every yearly actors snapshot in one pass, each computed from the films up to it.
WITH af AS (SELECT * FROM actor_films WHERE year BETWEEN 1970 AND 2021),
f AS (SELECT actorid, MIN(year) AS first_year FROM af GROUP BY 1),
s AS (SELECT actorid, unnest(generate_series(first_year, 2021)) AS current_year FROM f),
x AS (
  SELECT s.actorid, s.current_year,
    (SELECT MAX(actor) FROM af WHERE af.actorid = s.actorid AND af.year <= s.current_year) AS actor,
    (SELECT list({'film': film, 'votes': votes, 'rating': rating, 'filmid': filmid, 'year': year} ORDER BY year, filmid)
       FROM af WHERE af.actorid = s.actorid AND af.year <= s.current_year) AS films,
    (SELECT MAX(year) FROM af WHERE af.actorid = s.actorid AND af.year <= s.current_year) AS last_year
  FROM s
),
snaps AS (
  SELECT x.actorid, x.actor, x.films,
         CASE WHEN m.r > 8 THEN 'star' WHEN m.r > 7 THEN 'good' WHEN m.r > 6 THEN 'average' ELSE 'bad' END AS quality_class,
         x.last_year = x.current_year AS is_active,
         x.current_year::INT AS current_year
  FROM x
  LEFT JOIN (SELECT actorid, year, AVG(rating::DOUBLE) AS r FROM af GROUP BY 1, 2) m
    ON m.actorid = x.actorid AND m.year = x.last_year
)
SELECT * FROM snaps
