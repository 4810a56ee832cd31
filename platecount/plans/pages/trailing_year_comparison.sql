WITH sums AS (
    SELECT country, upper(fuel_type) AS fuel, nth_latest <= 12 AS is_current,
           sum(registrations) AS n
    FROM monthly_registrations
    JOIN market_coverage USING (country)
    JOIN {reported_months} USING (country, reg_month)
    WHERE nth_latest <= 24
    GROUP BY ALL
),
compared AS (
    SELECT country, fuel,
           coalesce(now.n, 0) AS total,
           coalesce(100 * (now.n - past.n) / nullif(past.n, 0), 0) AS perc_change,
           coalesce(100 * now.n / nullif(whole, 0), 0) AS share
    FROM (FROM sums WHERE is_current) now
    JOIN (FROM sums WHERE NOT is_current) past USING (country, fuel)
    JOIN (SELECT country, sum(n) AS whole FROM sums WHERE is_current GROUP BY ALL) USING (country)
)
SELECT *, row_number() OVER (PARTITION BY country ORDER BY total DESC, fuel)::INT AS sort_order
FROM compared
