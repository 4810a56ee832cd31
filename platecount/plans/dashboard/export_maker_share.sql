SELECT request_id, country, reg_month,
       100 * sum(part) OVER recent / nullif(sum(whole) OVER recent, 0) AS market_share
FROM {comparison_requests} JOIN {maker_series} USING (country, fuel, maker)
WINDOW recent AS (PARTITION BY request_id, country ORDER BY reg_month ROWS w - 1 PRECEDING)
QUALIFY count(part + whole) OVER recent = w
