-- The reference year's cells with their two ranks within their function.
SELECT *,
    CASE WHEN execution_rate IS NOT NULL
        THEN rank() OVER (cohort ORDER BY execution_rate DESC NULLS LAST) END AS rate_rank,
    CASE WHEN paid_per_capita IS NOT NULL
        THEN rank() OVER (cohort ORDER BY paid_per_capita DESC NULLS LAST) END AS per_capita_rank,
    count(DISTINCT entity_id) OVER cohort AS cohort_size
FROM {{function_execution}}
WHERE fiscal_year = 2024
WINDOW cohort AS (PARTITION BY function_name)
