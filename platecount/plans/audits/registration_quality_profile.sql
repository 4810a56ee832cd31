SELECT country, year(reg_month)::INT AS reg_year,
       count(*) AS n_rows,
       count(DISTINCT reg_month) AS n_months,
       count(*) - count(make) AS null_makes,
       count(*) - count(fuel_type) AS null_fuels,
       count(*) - count(registrations) AS null_counts,
       count(*) FILTER (registrations = 0) AS zero_counts,
       count(*) FILTER (registrations < 0) AS negative_counts,
       count(*) FILTER (loaded_at >= reg_month + INTERVAL 2 MONTH) AS late_rows,
       count(*) - count(DISTINCT (reg_month, make, fuel_type, registrations, loaded_at))
           AS repeated_rows
FROM monthly_registrations
GROUP BY ALL
