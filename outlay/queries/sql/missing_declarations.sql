-- The expected years that each entity has not declared.
WITH entities AS (
    SELECT entity_id, list(DISTINCT fiscal_year) AS declared
    FROM raw_ledger
    WHERE entity_id IS NOT NULL
    GROUP BY ALL
), expected AS (
    SELECT *, unnest(generate_series(2020, 2025)) AS fiscal_year FROM entities
)
SELECT entity_id, fiscal_year,
    list_max([other FOR other IN declared IF other < fiscal_year]) AS last_declared_year,
    list_min([other FOR other IN declared IF other > fiscal_year]) AS next_declared_year
FROM expected
WHERE NOT list_contains(declared, fiscal_year)
