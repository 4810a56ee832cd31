-- A maker's and the whole market's sum of a fuel, in the months since 2019 in which it has rows.
WITH used AS (
    SELECT country, reg_month, upper(fuel_type) AS fuel, make AS spelling, registrations
    FROM monthly_registrations
    WHERE reg_month >= DATE '2019-01-01'
),
makers AS (
    SELECT country, reg_month, fuel, maker, sum(registrations) AS part
    FROM used JOIN (SELECT DISTINCT * FROM make_aliases) USING (spelling)
    GROUP BY ALL
),
markets AS (SELECT country, reg_month, fuel, sum(registrations) AS whole FROM used GROUP BY ALL)
SELECT * FROM makers JOIN markets USING (country, reg_month, fuel)
