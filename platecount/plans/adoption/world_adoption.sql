SELECT 'world' AS country, reg_month,
       coalesce(sum(bev), 0) AS bev, coalesce(sum(total), 0) AS total, count(*) AS n_countries
FROM {adoption_series}
GROUP BY reg_month
