-- Each market's five best battery-electric makes of all time, the null make included.
SELECT country, make
FROM {make_sales}
GROUP BY country, make
QUALIFY row_number() OVER (PARTITION BY country ORDER BY sum(bev_sales) DESC, make NULLS LAST) <= 5
