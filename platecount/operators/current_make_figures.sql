-- The stored figure in force for each market, month and make.
SELECT DISTINCT ON (country, reg_month, make) country, reg_month, make, registrations
FROM make_totals
ORDER BY loaded_at DESC, registrations DESC NULLS LAST
