WITH loads AS (
    SELECT country, reg_month, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
           count(DISTINCT loaded_at) AS n_loads
    FROM monthly_registrations
    GROUP BY ALL
)
SELECT *, 100 * (final_total - first_total) / nullif(first_total, 0) AS revision_pct
FROM (
    SELECT loads.*,
           coalesce(sum(registrations) FILTER (loaded_at = first_loaded_at), 0) AS first_total,
           coalesce(sum(registrations), 0) AS final_total
    FROM loads JOIN monthly_registrations USING (country, reg_month)
    GROUP BY ALL
)
