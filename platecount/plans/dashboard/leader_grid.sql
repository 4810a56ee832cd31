-- The battery-electric sales of each leading make in every month that its market reported.
WITH leaders AS (
    SELECT country, make, min(width) AS width
    FROM (
        SELECT country, make, 'thick' AS width FROM {all_time_makes}
        UNION ALL
        SELECT country, make, 'thin' FROM {monthly_make_rank}
    )
    WHERE make IS NOT NULL
    GROUP BY ALL
)
SELECT country, make, reg_month, nth, width, coalesce(bev_sales, 0) AS sales
FROM leaders
JOIN {reported_months} USING (country)
LEFT JOIN {make_sales} USING (country, make, reg_month)
