-- Function amounts that differ from the sum of their subfunctions and residual.
WITH sums AS (
    SELECT fiscal_year, entity_id, stage, function_code,
        sum(coalesce(amount, 0)) FILTER (account_level = 'function') AS declared,
        sum(coalesce(amount, 0)) FILTER (account_level <> 'function') AS children
    FROM {{classify_accounts}}
    WHERE entity_id IS NOT NULL AND stage IS NOT NULL AND function_code IS NOT NULL
    GROUP BY ALL
)
SELECT *, coalesce(declared, 0) - coalesce(children, 0) AS difference,
    CASE WHEN declared IS NULL THEN 'no_parent' WHEN children IS NULL THEN 'no_children'
        ELSE 'mismatch' END AS finding
FROM sums
WHERE declared IS DISTINCT FROM children
