-- The sheets whose make block may be loaded.
SELECT DISTINCT country, reg_month, fetched_at FROM {sheet_blocks} WHERE makes_sound AND is_released
