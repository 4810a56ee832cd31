SELECT country, reg_month, make, bev_sales, coalesce(bev_percentage, 0) AS bev_percentage
FROM {maker_summary} JOIN market_coverage USING (country)
WHERE has_makes
QUALIFY reg_month = max(reg_month) OVER (PARTITION BY country)
