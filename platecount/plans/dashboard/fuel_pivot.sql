SELECT country, reg_month,
       coalesce(sum(total) FILTER (fuel = 'PETROL'), 0) AS petrol,
       coalesce(sum(total) FILTER (fuel = 'DIESEL'), 0) AS diesel,
       coalesce(sum(total) FILTER (fuel = 'BEV'), 0) AS bev,
       coalesce(sum(total) FILTER (fuel = 'HEV'), 0) AS hev,
       coalesce(sum(total) FILTER (fuel = 'PHEV'), 0) AS phev,
       coalesce(sum(total) FILTER (fuel = 'FHEV'), 0) AS fhev,
       coalesce(sum(total) FILTER (fuel = 'ICE'), 0) AS ice,
       sum(total) - petrol - diesel - bev - hev - phev - fhev - ice AS other_fuels
FROM {fuel_months}
WHERE reg_month >= DATE '2018-01-01'
GROUP BY country, reg_month
