SELECT country, reg_month, make, fuel_type, registrations
FROM {wide_csv_vintages} JOIN {current_releases} USING (country, release_id)
