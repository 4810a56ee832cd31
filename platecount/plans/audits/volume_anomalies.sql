SELECT country, reg_month, total, median(total) OVER earlier AS baseline,
       CASE WHEN total >= 2 * baseline THEN 'high'
            WHEN total <= baseline / 2 THEN 'low' END AS direction
FROM {market_months}
WINDOW earlier AS
    (PARTITION BY country ORDER BY reg_month ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier = 12 AND baseline > 0 AND direction IS NOT NULL
