-- Each entity's paid subfunctions as shares of the declared function amount.
WITH children AS (
    SELECT fiscal_year, entity_id, function_code, function_name,
        account_level, account_code, account_name, coalesce(sum(amount), 0) AS paid
    FROM {{classify_accounts}}
    WHERE stage = 'Despesas Pagas' AND entity_id IS NOT NULL
        AND account_level IN ('subfunction', 'residual')
    GROUP BY ALL
), parents AS (
    SELECT fiscal_year, entity_id, function_code, function_name, sum(paid) AS function_paid
    FROM {{function_execution}}
    GROUP BY ALL
)
SELECT children.*, function_paid,
    paid::DOUBLE / nullif(function_paid, 0)::DOUBLE * 100 AS share_pct,
    rank() OVER (PARTITION BY fiscal_year, entity_id, function_code ORDER BY paid DESC) AS paid_rank
FROM children
LEFT JOIN parents USING (fiscal_year, entity_id, function_code, function_name)
