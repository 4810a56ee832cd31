SELECT * FROM {wide_cells} WHERE registrations IS DISTINCT FROM 0
