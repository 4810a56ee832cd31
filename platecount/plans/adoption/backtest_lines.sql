-- Observed, fitted and projected shares of the markets and the world, for five cut-offs.
WITH kept AS (
    FROM (SELECT *, unnest([0, 6, 12, 24, 36]) AS months_back FROM {smoothed_shares})
    WHERE n_later >= months_back
),
fits AS (
    SELECT country, months_back, max(reg_month) AS cutoff,
           regr_slope(y, t) AS slope, regr_intercept(y, t) AS intercept,
           min(t) FILTER (p IS NOT NULL) AS first_t, max(t) FILTER (p IS NOT NULL) AS last_t
    FROM kept
    GROUP BY ALL
    HAVING count(y) >= 3
)
SELECT country, months_back, cutoff, 'observed' AS kind, reg_month, p AS share
FROM kept JOIN fits USING (country, months_back)
WHERE p IS NOT NULL
UNION ALL
SELECT country, months_back, cutoff, if(t > last_t, 'projection', 'fit'),
       (DATE '2018-01-01' + to_months(t::INT))::DATE,
       100 / (1 + exp(least(-(intercept + slope * t), 700)))
FROM (SELECT *, unnest(generate_series(first_t, last_t + 120)) AS t FROM fits)
