WITH pairs AS {consecutive_releases},
cells AS (SELECT * EXCLUDE (country) FROM {wide_cells} WHERE registrations <> 0),
sides AS (
    SELECT pairs.*, reg_month, fuel_type, make, registrations AS old_n, 0 AS new_n
    FROM pairs JOIN cells ON cells.release_id = previous_release_id
    UNION ALL
    SELECT pairs.*, reg_month, fuel_type, make, 0, registrations
    FROM pairs JOIN cells USING (release_id)
)
SELECT * EXCLUDE (old_n, new_n), sum(old_n) AS old_registrations, sum(new_n) AS new_registrations
FROM sides
SEMI JOIN (SELECT release_id AS previous_release_id, reg_month FROM {wide_data_lines})
    USING (previous_release_id, reg_month)
GROUP BY ALL
HAVING old_registrations <> new_registrations
