WITH earliest AS (
    SELECT DISTINCT ON (country, reg_month, fuel_type) country, reg_month, fuel_type, registrations
    FROM {sheet_fuel_block}
    WHERE reg_month < date_trunc('month', fetched_at)
    ORDER BY fetched_at
)
SELECT country, reg_month, fuel_type, registrations, 'stored' AS origin FROM fuel_totals
UNION ALL
SELECT *, 'release' FROM earliest ANTI JOIN fuel_totals USING (country, reg_month, fuel_type)
