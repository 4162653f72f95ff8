-- The nine checks, for a stored ledger that has the right columns and types.
WITH years AS {{check_coverage}},
    column_values AS {{check_column_values}},
    judged AS {{stored_rows_with_rules}},
levels AS (
    SELECT DISTINCT account_level,
        account_level IN ('total', 'function', 'subfunction', 'residual') AS is_known
    FROM stored_ledger
), checks (check_no, check_name, violations) AS (
    SELECT 1::BIGINT, 'columns', 0
    UNION ALL SELECT 2, 'types', 0
    UNION ALL SELECT 3, 'years', count(*) FROM years WHERE year_status <> 'present'
    UNION ALL SELECT 4, 'coverage', count(*) FROM years WHERE NOT coverage_passed
    UNION ALL SELECT 5, 'required', sum(null_rows)::BIGINT FROM column_values WHERE is_required
    UNION ALL SELECT 6, 'levels', count(*) FILTER (NOT is_known) + 4 - count(*) FILTER (is_known)
        FROM levels
    UNION ALL SELECT 7, 'totals', count(*) FROM judged WHERE len(total_rules) > 0
    UNION ALL SELECT 8, 'hierarchy', count(*) FROM judged WHERE len(null_rules) > 0
    UNION ALL SELECT 9, 'encoding', count(*) FROM column_values WHERE broken_rows > 0
)
SELECT *, violations = 0 AS passed FROM checks ORDER BY check_no
