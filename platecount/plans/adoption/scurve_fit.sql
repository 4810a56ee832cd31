SELECT country, count(y)::INT AS n_points,
       regr_slope(y, t) AS slope,
       regr_intercept(y, t) AS intercept,
       CASE WHEN count(DISTINCT y) = 1 THEN 1 ELSE corr(y, t) ** 2 END AS r2
FROM {smoothed_shares}
GROUP BY country
HAVING n_points >= 3
