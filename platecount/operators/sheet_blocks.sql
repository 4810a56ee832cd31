-- The distinct sheet rows, the blocks they are in, and whether their release's blocks are sound.
WITH lines AS (
    SELECT DISTINCT country, reg_month, fetched_at, row_idx, cells[1] AS label, cells[4] AS text,
           CASE WHEN regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?') THEN text::DOUBLE END AS n
    FROM sheet_rows
),
markers AS (
    SELECT country, reg_month, fetched_at,
           min(row_idx) FILTER (label = 'Total') AS total_idx,
           min(row_idx) FILTER (label = 'Benzin') AS fuel_idx
    FROM lines
    GROUP BY ALL
),
placed AS (
    SELECT *, row_idx < total_idx AS in_makes, row_idx BETWEEN fuel_idx AND fuel_idx + 7 AS in_fuels
    FROM lines JOIN markers USING (country, reg_month, fetched_at)
),
verdicts AS (
    SELECT country, reg_month, fetched_at,
           coalesce(bool_and(NOT in_makes OR text IS NULL OR n IS NOT NULL)
                    FILTER (total_idx IS NOT NULL), false) AS makes_sound,
           coalesce(bool_and(NOT in_fuels OR text IS NULL OR n IS NOT NULL)
                    FILTER (fuel_idx IS NOT NULL), false) AS fuels_sound
    FROM placed
    GROUP BY ALL
)
SELECT *, reg_month < date_trunc('month', fetched_at) AS is_released
FROM placed JOIN verdicts USING (country, reg_month, fetched_at)
