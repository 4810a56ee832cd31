-- The make cells of the well-formed CSV histories, zeros included.
SELECT * EXCLUDE (text), if(text = '-', 0, TRY_CAST(text AS DOUBLE)) AS registrations
FROM (
    SELECT release_id, country, line_no, reg_month, fuel_type,
           unnest(names) AS make, unnest(fields) AS text
    FROM {wide_data_lines}
)
WHERE make NOT IN ('Month', 'Year', 'Driving power')
