WITH trials AS (
    SELECT *, unnest(generate_series(1, 36))::INT AS months_back
    FROM {smoothed_shares}
    WHERE country <> 'world'
),
fits AS (
    SELECT country, months_back, max(reg_month) AS cutoff,
           regr_slope(y, t) AS slope, regr_intercept(y, t) AS intercept,
           arg_max(p, t) FILTER (p IS NOT NULL) AS last_p
    FROM trials
    WHERE n_later >= months_back
    GROUP BY ALL
    HAVING count(y) >= 3
)
SELECT country, months_back, cutoff, count(*)::INT AS n_withheld,
       avg(abs(p - 100 / (1 + exp(-(intercept + slope * t))))) AS mae,
       avg(abs(p - last_p)) AS naive_mae
FROM trials JOIN fits USING (country, months_back)
WHERE n_later < months_back AND p IS NOT NULL
GROUP BY ALL
