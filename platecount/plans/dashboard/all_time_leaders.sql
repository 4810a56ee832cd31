SELECT country, reg_month, make, fuel_type, registrations, 'thick' AS width
FROM monthly_registrations SEMI JOIN {all_time_makes} USING (country, make)
WHERE upper(fuel_type) = 'BEV'
