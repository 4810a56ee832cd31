WITH bev AS (
    SELECT *, loaded_at >= TIMESTAMP '2025-01-01' AS is_new
    FROM monthly_registrations
    WHERE upper(fuel_type) = 'BEV'
),
stored AS (
    SELECT country, reg_month, make, coalesce(sum(registrations), 0) AS old_bev_sales
    FROM bev
    WHERE NOT is_new
    GROUP BY ALL
)
SELECT country, reg_month, make, old_bev_sales, bev_sales, bev_percentage
FROM {maker_summary}
JOIN (SELECT DISTINCT country, reg_month FROM bev WHERE is_new) USING (country, reg_month)
LEFT JOIN stored USING (country, reg_month, make)
