WITH by_market AS (
    SELECT reg_month, total, fuel, unnest([country, 'world']) AS country FROM {fuel_months}
),
levels AS (
    SELECT year(reg_month)::INT AS reg_year, country, fuel,
           sum(total) AS registrations, count(DISTINCT reg_month) AS n_months
    FROM (SELECT reg_month, total, country, unnest([fuel, 'all']) AS fuel FROM by_market)
    GROUP BY ALL
)
SELECT levels.*, 100 * levels.registrations / nullif(whole.registrations, 0) AS share
FROM levels JOIN (FROM levels WHERE fuel = 'all') whole USING (reg_year, country)
