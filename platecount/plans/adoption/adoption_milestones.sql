WITH points AS (
    SELECT country, reg_month, p,
           min(p) OVER (PARTITION BY country ORDER BY reg_month DESC) AS lowest_from_here
    FROM {smoothed_shares}
    WHERE country <> 'world' AND p IS NOT NULL AND divisor > 0
)
SELECT country, threshold, min(reg_month) AS first_month, arg_min(p, reg_month) AS share,
       min(reg_month) FILTER (lowest_from_here >= threshold) AS held_since
FROM (SELECT *, unnest([5, 10, 25, 50]) AS threshold FROM points)
WHERE p >= threshold
GROUP BY ALL
