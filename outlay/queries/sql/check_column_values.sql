-- Nulls and replacement characters per column of the stored ledger.
WITH nulls AS (
    UNPIVOT (SELECT count(CASE WHEN COLUMNS(*) IS NULL THEN 1 END) FROM stored_ledger)
    ON COLUMNS(*) INTO NAME column_name VALUE null_rows
), broken AS (
    UNPIVOT (
        SELECT count(CASE WHEN contains(COLUMNS(*)::VARCHAR, chr(65533)) THEN 1 END)
        FROM stored_ledger
    ) ON COLUMNS(*) INTO NAME column_name VALUE broken_rows
)
SELECT column_name,
    column_name <> 'account_code' AND NOT contains(column_name, 'function') AS is_required,
    null_rows, broken_rows,
    broken_rows = 0 AND (null_rows = 0 OR NOT is_required) AS passed
FROM nulls
JOIN broken USING (column_name)
