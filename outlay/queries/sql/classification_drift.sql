-- Stored hierarchy values that differ from what the label gives.
WITH raw_ledger AS (
    SELECT DISTINCT ON (account)
        fiscal_year, institution, entity_id, state, population, stage, account, account_id, amount
    FROM stored_ledger
), compared AS (
    SELECT claim.account,
        unnest(['account_level', 'account_code', 'account_name', 'function_code',
            'subfunction_code', 'subfunction_name']) AS column_name,
        unnest([claim.account_level, claim.account_code, claim.account_name, claim.function_code,
            claim.subfunction_code, claim.subfunction_name]) AS stored_value,
        unnest([label.account_level, label.account_code, label.account_name, label.function_code,
            label.subfunction_code, label.subfunction_name]) AS label_value
    FROM stored_ledger AS claim
    JOIN {{classify_accounts}} AS label ON label.account IS NOT DISTINCT FROM claim.account
)
SELECT *, count(*) AS row_count
FROM compared
WHERE stored_value IS DISTINCT FROM label_value
GROUP BY ALL
