WITH pairs AS (
    SELECT country, coverage, latest_month,
           unnest(['fuel_history', 'trailing_year_comparison', 'latest_month_yoy',
                   'latest_top_makers', 'top_make_fuel_mix']) AS report
    FROM {market_freshness}
)
SELECT country, report,
       coverage = 'makes' OR (coverage = 'fuels' AND report NOT LIKE '%make%') AS served,
       CASE WHEN coverage = 'none' THEN 'not_listed' WHEN NOT served THEN 'no_makes' END AS refusal,
       latest_month
FROM pairs
