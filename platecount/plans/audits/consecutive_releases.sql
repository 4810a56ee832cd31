-- Each well-formed CSV history with data lines, and the market's one before it.
SELECT release_id,
       lag(release_id) OVER (PARTITION BY country ORDER BY fetched_at, release_id)
           AS previous_release_id,
       country
FROM (SELECT DISTINCT release_id, country, fetched_at FROM {wide_data_lines})
QUALIFY previous_release_id IS NOT NULL
