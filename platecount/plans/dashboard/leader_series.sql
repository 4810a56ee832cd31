SELECT country, make, reg_month, width,
       avg(sales) OVER (PARTITION BY country, make ORDER BY nth ROWS 2 PRECEDING) AS registrations
FROM {leader_grid}
QUALIFY nth >= 3
