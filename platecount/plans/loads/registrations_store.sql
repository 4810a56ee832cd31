SELECT country, reg_month, make, upper(fuel_type) AS fuel,
       sum(registrations) AS registrations, count(*) AS n_rows
FROM monthly_registrations JOIN market_coverage USING (country)
WHERE has_makes
GROUP BY ALL
