SELECT country, reg_month, fetched_at, row_idx, label AS make, n AS registrations
FROM {sheet_blocks}
WHERE makes_sound AND in_makes AND (label IS NOT NULL OR text IS NOT NULL)
