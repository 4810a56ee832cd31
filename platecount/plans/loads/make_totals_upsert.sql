WITH newest AS (
    SELECT country, reg_month, max(fetched_at) AS fetched_at
    FROM {usable_make_releases}
    GROUP BY ALL
)
SELECT country, reg_month, make, sum(registrations) AS registrations, 'release' AS origin
FROM {sheet_make_block} JOIN newest USING (country, reg_month, fetched_at)
WHERE make IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT *, 'stored'
FROM {current_make_figures} ANTI JOIN newest USING (country, reg_month)
WHERE make IS NOT NULL
