-- The data lines of the well-formed CSV histories, with their month and fuel label.
SELECT *,
       try_strptime(
           fields[list_position(names, 'Year')] || ' ' || fields[list_position(names, 'Month')],
           '%Y %B'
       )::DATE AS reg_month,
       nullif(fields[list_position(names, 'Driving power')], '') AS fuel_type
FROM {wide_lines}
JOIN {wide_headers} USING (release_id)
ANTI JOIN {wide_csv_faults} USING (release_id)
WHERE line_no > 0
