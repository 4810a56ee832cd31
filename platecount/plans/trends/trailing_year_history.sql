WITH spans AS (
    SELECT country, fuel, total, nth, unnest(range(24)) AS age
    FROM {fuel_months} JOIN {reported_months} USING (country, reg_month)
),
periods AS (
    SELECT country, fuel, nth + age AS nth,
           sum(total) FILTER (age < 12) AS total,
           sum(total) FILTER (age >= 12) AS previous_total
    FROM spans
    GROUP BY ALL
)
SELECT country, reg_month, fuel, total, previous_total,
       coalesce(100 * (total - previous_total) / nullif(previous_total, 0), 0) AS perc_change,
       coalesce(100 * total / nullif(whole, 0), 0) AS share
FROM periods
JOIN (SELECT country, nth, sum(total) AS whole FROM periods GROUP BY ALL) USING (country, nth)
JOIN {reported_months} USING (country, nth)
WHERE fuel IS NOT NULL AND total IS NOT NULL AND previous_total IS NOT NULL
