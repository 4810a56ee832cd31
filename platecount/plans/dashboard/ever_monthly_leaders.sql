SELECT country, reg_month, make, fuel_type, registrations, 'thin' AS width
FROM monthly_registrations SEMI JOIN {monthly_make_rank} USING (country, make)
WHERE upper(fuel_type) = 'BEV'
