-- Each declaration's total lines against the sum of its functions.
WITH sums AS (
    SELECT fiscal_year, entity_id, stage,
        sum(coalesce(amount, 0)) FILTER (account = 'Despesas Exceto Intraorçamentárias')
            AS main_total,
        sum(coalesce(amount, 0)) FILTER (account = 'Despesas Intraorçamentárias') AS intra_total,
        sum(coalesce(amount, 0)) FILTER (account_level = 'function') AS function_sum
    FROM {{classify_accounts}}
    WHERE entity_id IS NOT NULL AND stage IS NOT NULL AND account_level IN ('total', 'function')
    GROUP BY ALL
)
SELECT *,
    CASE WHEN main_total IS NULL THEN 'no_total'
        WHEN function_sum IS NULL THEN 'no_functions'
        WHEN function_sum = main_total THEN 'equals_main'
        WHEN function_sum = main_total + intra_total THEN 'equals_both'
        ELSE 'mismatch' END AS finding
FROM sums
