-- Each filing line once, with the level and function of its label.
WITH raw_ledger AS (SELECT DISTINCT * FROM filing_lines), labels AS (
    SELECT DISTINCT account AS label, account_level, function_code, function_name
    FROM {{classify_accounts}}
)
SELECT *, institution || state || population || stage || account || account_id || amount IS NULL
    AS is_incomplete
FROM raw_ledger
JOIN labels ON label IS NOT DISTINCT FROM account
