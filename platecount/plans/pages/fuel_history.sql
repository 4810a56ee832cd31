WITH sums AS (
    SELECT country, reg_month, upper(fuel_type) AS fuel, sum(registrations) AS registrations
    FROM monthly_registrations JOIN market_coverage USING (country)
    WHERE reg_month >= DATE '2018-01-01' AND fuel_type IS NOT NULL AND registrations IS NOT NULL
    GROUP BY ALL
)
SELECT country, reg_month, fuel, coalesce(registrations, 0) AS registrations, last_update
FROM (SELECT DISTINCT country, reg_month FROM sums)
JOIN (SELECT DISTINCT country, fuel FROM sums) USING (country)
JOIN (SELECT country, max(reg_month) AS last_update FROM sums GROUP BY ALL) USING (country)
LEFT JOIN sums USING (country, reg_month, fuel)
