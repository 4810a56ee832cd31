WITH releases AS {usable_make_releases},
figures AS (
    SELECT country, reg_month, fetched_at, make, sum(registrations) AS registrations, true AS listed
    FROM {sheet_make_block} JOIN releases USING (country, reg_month, fetched_at)
    WHERE make IS NOT NULL
    GROUP BY ALL
),
-- The releases in which a make appears, vanishes or gets another figure.
changes AS (
    SELECT *
    FROM releases
    JOIN (SELECT DISTINCT country, reg_month, make FROM figures) USING (country, reg_month)
    LEFT JOIN figures USING (country, reg_month, fetched_at, make)
    WINDOW of_make AS (PARTITION BY country, reg_month, make ORDER BY fetched_at)
    QUALIFY listed IS DISTINCT FROM lag(listed) OVER of_make
        OR registrations IS DISTINCT FROM lag(registrations) OVER of_make
)
SELECT country, reg_month, make, (count(listed) OVER in_order)::INT AS version_no, registrations,
       fetched_at AS valid_from, lead(fetched_at) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY country, reg_month, make ORDER BY fetched_at)
QUALIFY listed
