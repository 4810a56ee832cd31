SELECT *,
       100 * (total - previous_total) / nullif(previous_total, 0) AS total_growth,
       100 * (bev - previous_bev) / nullif(previous_bev, 0) AS bev_growth
FROM (
    SELECT now.reg_month, count(*) AS n_countries,
           sum(now.total) AS total, sum(past.total) AS previous_total,
           sum(now.bev) AS bev, sum(past.bev) AS previous_bev
    FROM {market_months} now
    JOIN {market_months} past
        ON past.country = now.country AND past.reg_month = now.reg_month - INTERVAL 1 YEAR
    GROUP BY ALL
)
