-- The stored figure in force for each market, month and fuel class.
SELECT DISTINCT ON (country, reg_month, fuel_type) country, reg_month, fuel_type, registrations
FROM fuel_totals
ORDER BY loaded_at DESC, registrations DESC NULLS LAST
