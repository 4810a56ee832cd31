-- Every observation with the share p over three of them, and its log-odds y where that exists.
SELECT *, CASE WHEN p > 0 AND p < 100 THEN ln(p / (100 - p)) END AS y
FROM (
    SELECT country, reg_month, t, n_later,
           sum(total) OVER recent AS divisor,
           CASE WHEN nth >= 3 THEN 100 * sum(bev) OVER recent / nullif(divisor, 0) END AS p
    FROM {observations}
    WINDOW recent AS (PARTITION BY country ORDER BY nth ROWS 2 PRECEDING)
)
