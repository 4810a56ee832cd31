SELECT country, threshold, min(reg_month) AS reg_month,
       arg_min(kind, reg_month) = 'projection' AS is_projected
FROM {scurve_projection}
JOIN {scurve_fit} USING (country)
JOIN (VALUES (25), (50), (75), (90)) AS thresholds(threshold) ON share >= threshold
WHERE kind <> 'observed' AND slope > 0
GROUP BY country, threshold
