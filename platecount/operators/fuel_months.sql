-- Registrations per market, month and fuel, unknown counts as 0.
SELECT country, reg_month, upper(fuel_type) AS fuel, coalesce(sum(registrations), 0) AS total
FROM monthly_registrations
GROUP BY ALL
