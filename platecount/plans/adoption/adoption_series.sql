SELECT country, reg_month, bev, total
FROM (
    SELECT country, reg_month, sum(registrations) AS bev
    FROM monthly_registrations
    WHERE upper(fuel_type) = 'BEV'
    GROUP BY ALL
)
JOIN (
    SELECT country, reg_month, sum(registrations) AS total FROM monthly_registrations GROUP BY ALL
) USING (country, reg_month)
WHERE reg_month >= DATE '2018-01-01'
