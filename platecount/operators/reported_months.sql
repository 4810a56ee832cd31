-- The months that each market reported, numbered from its first and from its latest.
SELECT country, reg_month,
       row_number() OVER (PARTITION BY country ORDER BY reg_month) AS nth,
       row_number() OVER (PARTITION BY country ORDER BY reg_month DESC) AS nth_latest
FROM (SELECT DISTINCT country, reg_month FROM monthly_registrations)
