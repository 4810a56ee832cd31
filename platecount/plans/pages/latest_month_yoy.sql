WITH sums AS (
    SELECT country, reg_month, upper(fuel_type) AS fuel, sum(registrations) AS n
    FROM monthly_registrations JOIN market_coverage USING (country)
    GROUP BY ALL
),
now AS (
    SELECT sums.* FROM sums JOIN {reported_months} USING (country, reg_month) WHERE nth_latest = 1
),
compared AS (
    SELECT country, now.reg_month, fuel,
           coalesce(now.n, 0) AS total,
           coalesce(100 * (now.n - past.n) / nullif(past.n, 0), 0) AS perc_change,
           coalesce(100 * now.n / nullif(whole, 0), 0) AS share
    FROM now
    JOIN sums past USING (country, fuel)
    JOIN (SELECT country, sum(n) AS whole FROM now GROUP BY ALL) USING (country)
    WHERE past.reg_month = now.reg_month - INTERVAL 1 YEAR
)
SELECT *, row_number() OVER (PARTITION BY country ORDER BY total DESC, fuel)::INT AS sort_order
FROM compared
