-- Function spellings that are not the dictionary's, with the kind of difference.
WITH spellings AS (
    SELECT function_code, cells.function_name, listed.function_name AS listed_name,
        regexp_replace(cells.function_name, '[\s\pZ]+', '', 'g') AS declared_letters,
        regexp_replace(listed.function_name, '[\s\pZ]+', '', 'g') AS listed_letters,
        count(DISTINCT entity_id) AS entities, sum(committed) AS committed, sum(paid) AS paid
    FROM {{function_execution}} AS cells
    LEFT JOIN function_names AS listed USING (function_code)
    GROUP BY ALL
)
SELECT function_code, function_name, listed_name,
    CASE WHEN listed_name IS NULL THEN 'unknown_code'
        WHEN contains(function_name, chr(65533)) THEN 'broken_characters'
        WHEN declared_letters = listed_letters THEN 'spacing'
        WHEN lower(declared_letters) = lower(listed_letters) THEN 'case'
        WHEN strip_accents(lower(declared_letters)) = strip_accents(lower(listed_letters))
            THEN 'accents'
        ELSE 'wording' END AS difference,
    entities, committed, paid
FROM spellings
WHERE function_name IS DISTINCT FROM listed_name
