-- Each entity's rank in the priority functions, in its state and nationally.
WITH totals AS (
    SELECT state, entity_id, function_name, sum(committed) AS committed, sum(paid) AS paid,
        CASE WHEN sum(committed) > 0 THEN sum(paid)::DOUBLE / sum(committed)::DOUBLE END AS rate
    FROM {{function_execution}}
    WHERE fiscal_year = 2024 AND function_name IN ('Saúde', 'Educação')
    GROUP BY ALL
)
SELECT * EXCLUDE (rate),
    CASE WHEN rate IS NOT NULL
        THEN rank() OVER (in_state ORDER BY rate DESC NULLS LAST) END AS state_rank,
    count(*) OVER in_state AS state_cohort,
    CASE WHEN rate IS NOT NULL
        THEN rank() OVER (in_country ORDER BY rate DESC NULLS LAST) END AS national_rank,
    count(*) OVER in_country AS national_cohort
FROM totals
WINDOW in_state AS (PARTITION BY state, function_name), in_country AS (PARTITION BY function_name)
