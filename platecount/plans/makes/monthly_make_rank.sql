SELECT country, reg_month,
       row_number() OVER (PARTITION BY country, reg_month ORDER BY bev_sales DESC, make)::INT
           AS place,
       make, bev_sales
FROM {make_sales}
WHERE make IS NOT NULL
QUALIFY place <= 5
