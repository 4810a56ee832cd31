SELECT country, reg_month, fuel,
       avg(part) OVER recent AS registrations,
       100 * sum(part) OVER recent / nullif(sum(whole) OVER recent, 0) AS share
FROM {fuel_grid}
WINDOW recent AS (PARTITION BY country, fuel ORDER BY nth ROWS 2 PRECEDING)
QUALIFY nth >= 3
