-- The display name of every market code in the facts, the coverage list or the export requests.
SELECT country,
       CASE country
           WHEN 'nz' THEN 'New Zealand'
           WHEN 'hk' THEN 'Hong Kong'
           WHEN 'us' THEN 'US'
           WHEN 'uk' THEN 'UK'
           ELSE array_to_string(
               [upper(run[1]) || run[2:] FOR run IN regexp_extract_all(country, '\pL+|\PL+')], ''
           )
       END AS country_label
FROM (
    SELECT country FROM monthly_registrations
    UNION SELECT country FROM market_coverage
    UNION SELECT lower(unnest(countries)) FROM export_requests
)
