-- Each of a market's fuels in each month it reported since 2018, beside the month's whole sum.
WITH sums AS (FROM {fuel_months} WHERE reg_month >= DATE '2018-01-01'),
months AS (
    SELECT country, reg_month, sum(total) AS whole,
           row_number() OVER (PARTITION BY country ORDER BY reg_month) AS nth
    FROM sums
    GROUP BY country, reg_month
)
SELECT months.*, fuels.fuel, coalesce(sums.total, 0) AS part
FROM months
JOIN (SELECT DISTINCT country, fuel FROM sums) fuels USING (country)
LEFT JOIN sums ON sums.country = months.country
    AND sums.reg_month = months.reg_month
    AND sums.fuel IS NOT DISTINCT FROM fuels.fuel
