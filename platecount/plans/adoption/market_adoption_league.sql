WITH ranked AS (
    SELECT year(reg_month)::INT AS reg_year, country, 100 * sum(bev) / sum(total) AS bev_share,
           rank() OVER (PARTITION BY reg_year ORDER BY bev_share DESC)::INT AS place
    FROM {market_months}
    WHERE reg_month >= DATE '2018-01-01'
    GROUP BY reg_year, country
    HAVING count(*) = 12 AND sum(total) > 0
)
SELECT now.*, past.place - now.place AS places_gained
FROM ranked now
LEFT JOIN ranked past ON past.country = now.country AND past.reg_year = now.reg_year - 1
