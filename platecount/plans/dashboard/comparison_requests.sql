-- The manufacturer comparisons, one row per requested market.
SELECT DISTINCT request_id, w, maker, fuel_type, upper(fuel_type) AS fuel,
       unnest(markets) AS country
FROM {distinct_requests}
WHERE dataset = 2 AND maker IS NOT NULL AND fuel_type IS NOT NULL
