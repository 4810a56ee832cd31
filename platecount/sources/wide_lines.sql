-- The unquoted fields of every line of the fetched CSV histories; line 0 is the header.
WITH files AS (
    SELECT release_id, country, fetched_at,
           len(string_split(body, '"')) % 2 = 1 AS quotes_close,
           regexp_extract_all(
               regexp_replace(body, '^' || chr(65279), ''), '("[^"]*"|[^"\n])*(\n|$)'
           ) AS raw_lines,
           [regexp_replace(raw, '\r?\n$', '') FOR raw IN raw_lines] AS bare_lines,
           [bare FOR bare IN bare_lines IF bare <> ''] AS lines
    FROM wide_releases
    WHERE http_status = 200 AND body IS NOT NULL
)
SELECT release_id, country, fetched_at, quotes_close, (position - 1)::INT AS line_no,
       [if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1)] AS fields
FROM (
    SELECT release_id, country, fetched_at, quotes_close,
           unnest(lines) AS line, generate_subscripts(lines, 1) AS position
    FROM files
)
