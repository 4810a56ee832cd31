WITH headers AS {wide_headers},
lines AS (FROM {wide_lines} JOIN headers USING (release_id) WHERE line_no > 0),
cells AS (
    SELECT release_id, line_no, unnest(names) AS column_name, unnest(fields) AS raw_text
    FROM lines
    WHERE len(fields) = len(names)
)
SELECT release_id, line_no, 'cell' AS fault, column_name, raw_text
FROM cells
WHERE NOT CASE column_name
    WHEN 'Driving power' THEN true
    WHEN 'Year' THEN regexp_full_match(raw_text, '[0-9]{4}')
    WHEN 'Month'
        THEN lower(raw_text) IN [lower(monthname(make_date(2000, m, 1))) FOR m IN range(1, 13)]
    ELSE regexp_full_match(raw_text, '|-|-?[0-9]+(\.[0-9]+)?')
END
UNION ALL
SELECT release_id, line_no, 'field_count', NULL, NULL FROM lines WHERE len(fields) <> len(names)
UNION ALL
SELECT release_id, 0, 'file', NULL, NULL
FROM wide_releases ANTI JOIN headers USING (release_id)
WHERE http_status = 200 AND body IS NOT NULL
