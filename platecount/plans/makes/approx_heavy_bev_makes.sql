SELECT year(reg_month)::INT AS reg_year, make, sum(registrations) AS est_sales,
       sum(est_sales) OVER (PARTITION BY reg_year) AS year_total
FROM monthly_registrations
WHERE upper(fuel_type) = 'BEV' AND make IS NOT NULL AND registrations > 0
GROUP BY reg_year, make
QUALIFY 100 * est_sales >= year_total
