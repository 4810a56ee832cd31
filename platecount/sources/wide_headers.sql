-- The headers of the CSV histories whose quotes close and whose column names are usable.
SELECT release_id, fields AS names
FROM {wide_lines}
WHERE line_no = 0
    AND quotes_close
    AND list_has_all(fields, ['Month', 'Year', 'Driving power'])
    AND NOT list_contains(fields, '')
    AND len(list_distinct(fields)) = len(fields)
