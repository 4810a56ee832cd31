SELECT country, reg_month, fetched_at, fuel_type, coalesce(sum(n), 0) AS registrations
FROM {sheet_blocks} JOIN fuel_labels ON label = source_label
WHERE fuels_sound AND in_fuels
GROUP BY ALL
