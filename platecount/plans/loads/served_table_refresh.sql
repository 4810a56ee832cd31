WITH refreshed AS {current_releases},
merged AS (
    SELECT country, reg_month, fuel_labels.fuel_type, registrations, 'wide' AS origin
    FROM {wide_csv_refresh} history LEFT JOIN fuel_labels ON history.fuel_type = source_label
    UNION ALL
    SELECT *, 'workbook' FROM {current_fuel_figures} ANTI JOIN refreshed USING (country)
    UNION ALL
    SELECT country, reg_month, fuel_type, registrations, 'kept'
    FROM monthly_registrations
    ANTI JOIN refreshed USING (country)
    ANTI JOIN fuel_totals USING (country, reg_month)
)
SELECT country, reg_month, upper(fuel_type) AS fuel, origin,
       count(*) AS n_rows, coalesce(sum(registrations), 0) AS registrations
FROM merged
GROUP BY ALL
