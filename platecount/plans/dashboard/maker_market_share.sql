SELECT country, maker, reg_month,
       100 * sum(part) OVER recent / nullif(sum(whole) OVER recent, 0) AS market_share
FROM {maker_series}
WHERE fuel = 'BEV'
WINDOW recent AS (PARTITION BY country, maker ORDER BY reg_month ROWS 2 PRECEDING)
QUALIFY count(part + whole) OVER recent = 3
