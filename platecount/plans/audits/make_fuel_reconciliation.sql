WITH makes AS (
    SELECT country, reg_month, coalesce(sum(registrations), 0) AS make_total
    FROM {current_make_figures}
    GROUP BY ALL
),
fuels AS (
    SELECT country, reg_month, coalesce(sum(registrations), 0) AS fuel_total
    FROM {current_fuel_figures}
    GROUP BY ALL
)
SELECT *, make_total - fuel_total AS difference,
       CASE WHEN make_total IS NULL THEN 'no_makes'
            WHEN fuel_total IS NULL THEN 'no_fuels'
            WHEN make_total = fuel_total THEN 'equal'
            ELSE 'differs' END AS verdict
FROM makes FULL JOIN fuels USING (country, reg_month)
