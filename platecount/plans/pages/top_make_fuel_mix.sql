WITH sums AS (
    SELECT country, make, upper(fuel_type) AS fuel, coalesce(sum(registrations), 0)::BIGINT AS part
    FROM monthly_registrations
    JOIN market_coverage USING (country)
    JOIN {reported_months} USING (country, reg_month)
    WHERE has_makes AND nth_latest = 1
    GROUP BY ALL
),
best AS (
    SELECT country, make, sum(part) AS whole
    FROM sums
    GROUP BY country, make
    QUALIFY row_number() OVER (PARTITION BY country ORDER BY whole DESC, make NULLS LAST) <= 5
)
-- Tenths of a percent in whole numbers, halves away from zero.
SELECT country, make, fuel,
       coalesce(
           sign(part) * sign(whole)
               * ((2000 * abs(part) + abs(whole)) // nullif(2 * abs(whole), 0)),
           0
       )::DOUBLE / 10 AS market_share
FROM sums JOIN best USING (country, make)
