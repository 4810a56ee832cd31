WITH overall AS (
    SELECT DISTINCT ON (country) country, total AS peak_total, reg_month AS peak_month
    FROM {market_months}
    WHERE reg_month >= DATE '2018-01-01'
    ORDER BY total DESC, reg_month
),
of_fuel AS (
    SELECT DISTINCT ON (country)
           country, total AS peak_fuel_total, reg_month AS peak_fuel_month, fuel AS peak_fuel
    FROM {fuel_months}
    WHERE reg_month >= DATE '2018-01-01' AND fuel IS NOT NULL
    ORDER BY total DESC, reg_month, fuel
)
SELECT * FROM overall LEFT JOIN of_fuel USING (country)
