SELECT now.country, now.reg_month, now.fuel, now.total, past.total AS previous_total,
       coalesce(100 * (now.total - past.total) / nullif(past.total, 0), 0) AS perc_change,
       coalesce(100 * now.total / nullif(market.total, 0), 0) AS share
FROM {fuel_months} now
JOIN {market_months} market USING (country, reg_month)
JOIN {fuel_months} past ON past.country = now.country
    AND past.fuel = now.fuel
    AND past.reg_month = now.reg_month - INTERVAL 1 YEAR
