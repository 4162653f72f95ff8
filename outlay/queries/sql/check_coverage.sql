-- Years and entities in the stored ledger against the control slips.
WITH found AS (
    SELECT fiscal_year, count(DISTINCT entity_id) AS entities FROM stored_ledger GROUP BY ALL
), announced AS (
    SELECT fiscal_year, sum(announced_entities)::BIGINT AS entities FROM control_slips GROUP BY ALL
)
SELECT fiscal_year,
    CASE WHEN fiscal_year NOT BETWEEN 2020 AND 2025 THEN 'unexpected'
        WHEN found.entities IS NULL THEN 'missing' ELSE 'present' END AS year_status,
    coalesce(found.entities, 0) AS found_entities,
    coalesce(announced.entities, 0) AS expected_entities,
    found_entities = expected_entities AS coverage_passed
FROM generate_series(2020, 2025) AS expected (fiscal_year)
FULL JOIN found USING (fiscal_year)
FULL JOIN announced USING (fiscal_year)
WHERE fiscal_year IS NOT NULL
