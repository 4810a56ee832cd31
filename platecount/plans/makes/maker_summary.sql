SELECT country, reg_month, make, bev_sales, 100 * bev_sales / nullif(bev, 0) AS bev_percentage
FROM {make_sales} JOIN {market_months} USING (country, reg_month)
WHERE make IS NOT NULL
