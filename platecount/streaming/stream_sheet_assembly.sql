WITH newest AS (
    SELECT country, reg_month, max(fetched_at) AS fetched_at
    FROM {sheet_blocks}
    WHERE fuels_sound AND is_released
    GROUP BY ALL
)
SELECT country, reg_month, fuel_type, fetched_at, registrations
FROM {sheet_fuel_block} JOIN newest USING (country, reg_month, fetched_at)
