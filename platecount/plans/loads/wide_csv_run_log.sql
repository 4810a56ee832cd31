WITH contents AS (
    SELECT release_id, latest_month, coalesce(n_rows, 0) AS n_rows
    FROM {wide_headers}
    LEFT JOIN (
        SELECT release_id, max(reg_month) AS latest_month FROM {wide_data_lines} GROUP BY ALL
    ) USING (release_id)
    LEFT JOIN (SELECT release_id, count(*) AS n_rows FROM {wide_csv_vintages} GROUP BY ALL)
        USING (release_id)
    ANTI JOIN {wide_csv_faults} USING (release_id)
)
SELECT release_id, country,
       (date_trunc('month', fetched_at) - INTERVAL 1 MONTH)::DATE AS expected_month,
       latest_month, n_rows,
       CASE WHEN http_status <> 200 OR body IS NULL THEN 'fetch_failed'
            WHEN n_rows IS NULL THEN 'malformed'
            WHEN latest_month = expected_month THEN 'updated'
            ELSE 'not_released' END AS outcome
FROM wide_releases LEFT JOIN contents USING (release_id)
