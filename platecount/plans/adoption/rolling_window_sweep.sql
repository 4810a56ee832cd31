SELECT country, window_size, reg_month,
       avg(series.bev) OVER recent AS bev,
       avg(series.total) OVER recent AS total,
       100 * sum(series.bev) OVER recent / nullif(sum(series.total) OVER recent, 0) AS share
FROM (SELECT *, unnest(generate_series(1, 12))::INT AS window_size FROM {adoption_series}) series
WINDOW recent AS
    (PARTITION BY country, window_size ORDER BY reg_month ROWS window_size - 1 PRECEDING)
QUALIFY count(series.bev + series.total) OVER recent = window_size
