-- The adoption series of the markets and the world, numbered from the first and from the last.
SELECT country, reg_month, coalesce(bev, 0) AS bev, coalesce(total, 0) AS total,
       date_diff('month', DATE '2018-01-01', reg_month) AS t,
       row_number() OVER (PARTITION BY country ORDER BY reg_month) AS nth,
       row_number() OVER (PARTITION BY country ORDER BY reg_month DESC) - 1 AS n_later
FROM (FROM {adoption_series} UNION ALL BY NAME FROM {world_adoption})
