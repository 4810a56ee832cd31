SELECT country, reg_month, release_id,
       count(*) AS n_rows, coalesce(sum(registrations), 0) AS registrations
FROM {wide_csv_vintages} JOIN {current_releases} USING (country, release_id)
GROUP BY ALL
