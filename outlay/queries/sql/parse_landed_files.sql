-- The data lines of the valid landed files as typed rows.
WITH numbered AS (
    SELECT path, generate_subscripts(lines, 1) AS line_no, fiscal_year, unnest(lines) AS line
    FROM {{landed_texts}}
    WHERE verdict = 'valid'
), split AS (
    SELECT *,
        regexp_extract_all(line || ';', '((?:[^;"]|"[^"]*")*);', 1) AS pieces,
        len(pieces) <> 8 OR len(string_split(line, '"')) % 2 = 0 AS is_malformed
    FROM numbered
    WHERE line_no > 4 AND line <> ''
), unquoted AS (
    SELECT *,
        CASE WHEN NOT is_malformed THEN [
            nullif(replace(if(piece LIKE '"%"', piece[2:-2], piece), '""', '"'), '')
            FOR piece IN pieces
        ] END AS fields
    FROM split
)
SELECT path, line_no, fiscal_year,
    fields[1] AS institution, fields[2] AS entity_id, fields[3] AS state,
    try_cast(regexp_extract(replace(fields[4], '.', ''), '^-?[0-9]+$') AS BIGINT) AS population,
    fields[5] AS stage, fields[6] AS account, fields[7] AS account_id,
    try_cast(
        replace(regexp_extract(replace(fields[8], '.', ''), '^-?[0-9]+(,[0-9]{1,2})?$'), ',', '.')
        AS DECIMAL(18, 2)
    ) AS amount,
    is_malformed
FROM unquoted
