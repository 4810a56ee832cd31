-- Battery-electric sales per market, month and make, the null make included.
SELECT country, reg_month, make, coalesce(sum(registrations), 0) AS bev_sales
FROM monthly_registrations
WHERE upper(fuel_type) = 'BEV'
GROUP BY ALL
