SELECT request_id, country, country_label, maker, fuel_type
FROM {comparison_requests}
JOIN {country_labels} USING (country)
ANTI JOIN {maker_series} USING (country, fuel, maker)
