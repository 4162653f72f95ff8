-- Headline counts of the execution table.
UNPIVOT (
    SELECT count(*) AS execution_rows,
        5::BIGINT AS complete_years,
        count(DISTINCT entity_id) FILTER (fiscal_year = 2024) AS entities,
        count(DISTINCT function_code) FILTER (fiscal_year = 2024) AS functions
    FROM {{function_execution}}
) ON COLUMNS(*) INTO NAME metric VALUE total
