SELECT country, country_label,
       CASE has_makes WHEN true THEN 'makes' WHEN false THEN 'fuels' ELSE 'none' END AS coverage,
       latest_month,
       date_diff('month', latest_month, DATE '2024-12-01')::INT AS months_behind,
       coalesce(months_behind = 0, false) AS is_fresh
FROM market_coverage
FULL JOIN (SELECT country, max(reg_month) AS latest_month FROM monthly_registrations GROUP BY ALL)
    USING (country)
JOIN {country_labels} USING (country)
