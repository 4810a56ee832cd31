-- Battery-electric and total registrations per market and month, unknown counts as 0.
SELECT country, reg_month,
       coalesce(sum(registrations) FILTER (upper(fuel_type) = 'BEV'), 0) AS bev,
       coalesce(sum(registrations), 0) AS total
FROM monthly_registrations
GROUP BY ALL
