SELECT request_id, country, make, reg_month, width, avg(sales) OVER recent AS registrations
FROM {distinct_requests} JOIN {leader_grid} ON country = markets[1]
WHERE dataset = 4
WINDOW recent AS (PARTITION BY request_id, make ORDER BY nth ROWS w - 1 PRECEDING)
QUALIFY nth >= w
