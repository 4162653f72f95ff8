-- The parts of each function from the lowest execution rate up.
WITH totals AS (
    SELECT function_code, account_code, count(DISTINCT entity_id) AS entities,
        coalesce(sum(amount) FILTER (stage = 'Despesas Empenhadas'), 0) AS committed,
        coalesce(sum(amount) FILTER (stage = 'Despesas Pagas'), 0) AS paid
    FROM {{classify_accounts}}
    WHERE fiscal_year = 2024 AND entity_id IS NOT NULL
        AND stage IN ('Despesas Empenhadas', 'Despesas Pagas')
        AND account_level IN ('subfunction', 'residual')
    GROUP BY ALL
), rated AS (
    SELECT *, committed - paid AS unpaid,
        CASE WHEN committed > 0 THEN paid::DOUBLE / committed::DOUBLE END AS execution_rate
    FROM totals
)
SELECT *,
    CASE WHEN execution_rate IS NOT NULL
        THEN rank() OVER (PARTITION BY function_code ORDER BY execution_rate NULLS LAST)
    END AS lowest_rate_rank
FROM rated
