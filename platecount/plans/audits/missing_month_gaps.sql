WITH spans AS (
    SELECT country, min(reg_month) AS first_month, max(reg_month) AS last_month
    FROM monthly_registrations JOIN market_coverage USING (country)
    GROUP BY ALL
),
expected AS (
    SELECT *,
        unnest(generate_series(first_month, DATE '2024-12-01', INTERVAL 1 MONTH))::DATE AS reg_month
    FROM spans
),
missing AS (
    SELECT *,
           date_diff('month', first_month, reg_month)
               - row_number() OVER (PARTITION BY country ORDER BY reg_month) AS run
    FROM expected ANTI JOIN monthly_registrations USING (country, reg_month)
)
SELECT country, min(reg_month) AS gap_start, max(reg_month) AS gap_end, count(*)::INT AS n_months,
       bool_and(reg_month > last_month) AS is_trailing
FROM missing
GROUP BY country, run
