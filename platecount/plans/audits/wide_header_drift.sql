WITH pairs AS {consecutive_releases},
makes AS (
    SELECT release_id AS file_id, make, coalesce(sum(registrations), 0) AS registrations
    FROM {wide_cells}
    GROUP BY ALL
),
sides AS (
    SELECT pairs.*, make, 'added' AS drift, registrations
    FROM pairs JOIN makes ON file_id = release_id
    UNION ALL
    SELECT pairs.*, make, 'removed', registrations
    FROM pairs JOIN makes ON file_id = previous_release_id
)
SELECT * FROM sides QUALIFY count(*) OVER (PARTITION BY release_id, make) = 1
