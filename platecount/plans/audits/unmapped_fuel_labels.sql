WITH last_files AS (
    SELECT DISTINCT ON (country) release_id
    FROM wide_releases JOIN {wide_csv_run_log} USING (release_id, country)
    WHERE n_rows IS NOT NULL
    ORDER BY fetched_at DESC, release_id DESC
),
used AS (
    SELECT 'wide' AS feed, fuel_type AS source_label, country, reg_month, registrations
    FROM {wide_data_lines}
    JOIN last_files USING (release_id)
    LEFT JOIN (SELECT release_id, line_no, registrations FROM {wide_cells})
        USING (release_id, line_no)
    UNION ALL
    SELECT 'sheet', label, country, reg_month, n
    FROM {sheet_blocks}
    WHERE fuels_sound AND in_fuels
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY country, reg_month)
)
SELECT feed, source_label, count(DISTINCT country) AS n_countries,
       min(reg_month) AS first_month, max(reg_month) AS last_month,
       coalesce(sum(registrations), 0) AS registrations
FROM used ANTI JOIN fuel_labels USING (source_label)
WHERE source_label <> ''
GROUP BY ALL
