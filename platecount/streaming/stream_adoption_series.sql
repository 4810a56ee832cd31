SELECT country, reg_month, bev, total, 100 * bev / nullif(total, 0) AS share,
       count(*) AS n_rows, max(loaded_at) AS last_loaded_at
FROM monthly_registrations JOIN {market_months} USING (country, reg_month)
WHERE reg_month >= DATE '2018-01-01'
GROUP BY ALL
HAVING bool_or(upper(fuel_type) = 'BEV')
