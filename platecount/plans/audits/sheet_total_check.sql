SELECT country, reg_month, fetched_at,
       max(n) FILTER (row_idx = total_idx) AS printed_total,
       CASE WHEN makes_sound THEN coalesce(sum(n) FILTER (in_makes), 0) END AS make_sum,
       CASE WHEN fuels_sound
            THEN coalesce(sum(n) FILTER (in_fuels AND source_label IS NOT NULL), 0) END AS fuel_sum,
       coalesce(printed_total = make_sum AND make_sum = fuel_sum, false) AS balanced
FROM {sheet_blocks} LEFT JOIN fuel_labels ON label = source_label
GROUP BY country, reg_month, fetched_at, makes_sound, fuels_sound
