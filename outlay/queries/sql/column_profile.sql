-- Nulls per column of the classified ledger, overall and in subfunction 031.
WITH ledger AS {{classify_accounts}}, counts AS (
    SELECT 'all' AS scope, count(*) AS scope_rows, count(COLUMNS(*)) FROM ledger
    UNION ALL
    SELECT '031', count(*), count(COLUMNS(*)) FROM ledger WHERE subfunction_code = '031'
)
SELECT scope, column_name,
    CASE WHEN column_name IN ('fiscal_year', 'population') THEN 'bigint'
        WHEN column_name = 'amount' THEN 'decimal(18,2)' ELSE 'string' END AS data_type,
    scope_rows - filled AS null_rows,
    round_even(null_rows / nullif(scope_rows, 0) * 100 * 100, 0) / 100 AS null_pct
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (scope, scope_rows)) INTO NAME column_name VALUE filled)
