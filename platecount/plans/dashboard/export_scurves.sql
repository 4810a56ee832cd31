WITH asked AS (
    SELECT DISTINCT request_id, w, country, unnest(months_back) AS months_back
    FROM (SELECT *, unnest(markets) AS country FROM {distinct_requests} WHERE dataset = 3)
),
points AS (
    SELECT request_id, country, months_back, t,
           100 * sum(bev) OVER recent / nullif(sum(total) OVER recent, 0) AS observed
    FROM asked JOIN {observations} USING (country)
    WHERE n_later >= months_back
    WINDOW recent AS (PARTITION BY request_id, country, months_back ORDER BY t ROWS w - 1 PRECEDING)
    QUALIFY nth >= w AND observed IS NOT NULL
),
fits AS (
    SELECT request_id, country, months_back, min(t) AS first_t, max(t) AS last_t,
           regr_slope(y, t) AS slope, regr_intercept(y, t) AS intercept
    FROM (
        SELECT *,
               CASE WHEN observed > 0 AND observed < 100
                    THEN ln(observed / (100 - observed)) END AS y
        FROM points
    )
    GROUP BY ALL
    HAVING count(y) >= 3
)
SELECT request_id, country, months_back,
       (DATE '2018-01-01' + to_months(t::INT))::DATE AS reg_month,
       observed,
       100 / (1 + exp(least(-(intercept + slope * t), 700))) AS fitted
FROM (SELECT *, unnest(generate_series(first_t, last_t + 120)) AS t FROM fits)
LEFT JOIN points USING (request_id, country, months_back, t)
