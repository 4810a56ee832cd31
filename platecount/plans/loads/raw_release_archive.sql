WITH fetches AS (
    SELECT 'wide' AS feed, * REPLACE (encode(body) AS body) FROM wide_releases
    UNION ALL
    SELECT 'workbook', * FROM workbook_releases
)
SELECT feed, country, file_path, sha256(body) AS sha256, octet_length(body) AS n_bytes,
       min(fetched_at) AS first_fetched_at, count(*) AS n_fetches
FROM fetches
WHERE http_status = 200 AND body IS NOT NULL
GROUP BY ALL
