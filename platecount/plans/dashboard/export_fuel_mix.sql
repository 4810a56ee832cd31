SELECT request_id, country, reg_month, fuel,
       CASE WHEN as_share IS FALSE THEN avg(part) OVER recent
            ELSE 100 * sum(part) OVER recent / nullif(sum(whole) OVER recent, 0) END AS amount
FROM {distinct_requests} JOIN {fuel_grid} ON country = markets[1]
WHERE dataset = 1
WINDOW recent AS (PARTITION BY request_id, fuel ORDER BY nth ROWS w - 1 PRECEDING)
QUALIFY nth >= w
