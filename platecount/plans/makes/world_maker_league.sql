WITH named AS (
    SELECT year(reg_month)::INT AS reg_year, country, make AS spelling,
           coalesce(registrations, 0) AS n,
           CASE WHEN upper(fuel_type) = 'BEV' THEN n ELSE 0 END AS electric
    FROM monthly_registrations
    WHERE make IS NOT NULL
),
makers AS (
    SELECT reg_year, maker, sum(electric) AS bev, sum(n) AS total,
           count(DISTINCT country) AS n_countries
    FROM named JOIN (SELECT DISTINCT * FROM make_aliases) USING (spelling)
    GROUP BY ALL
)
SELECT reg_year, maker,
       row_number() OVER (PARTITION BY reg_year ORDER BY bev DESC, maker)::INT AS place,
       bev, total, n_countries,
       100 * bev / nullif(total, 0) AS bev_mix,
       100 * bev / nullif(world_bev, 0) AS world_bev_share
FROM makers
JOIN (SELECT reg_year, sum(electric) AS world_bev FROM named GROUP BY ALL) USING (reg_year)
