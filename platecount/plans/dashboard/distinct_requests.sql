-- The export requests without retries, with the window size in effect and lower-case markets.
SELECT DISTINCT * EXCLUDE (countries),
       coalesce(rolling_window, 1) AS w,
       [lower(code) FOR code IN countries] AS markets
FROM export_requests
