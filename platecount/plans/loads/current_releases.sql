-- Each market's last CSV history that passed all checks.
SELECT DISTINCT ON (country) country, release_id
FROM wide_releases JOIN {wide_csv_run_log} USING (release_id, country)
WHERE outcome = 'updated'
ORDER BY fetched_at DESC, release_id DESC
