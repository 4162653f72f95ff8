-- The stored rows that fail a row check.
SELECT * EXCLUDE (total_rules, null_rules),
    concat_ws(',',
        CASE WHEN fiscal_year || institution || entity_id || state || population || stage || account
            || account_level || account_name || account_id || amount IS NULL THEN 'required' END,
        CASE WHEN len(total_rules) > 0 THEN 'totals' END,
        CASE WHEN len(null_rules) > 0 THEN 'hierarchy' END,
        CASE WHEN contains(
            concat(institution, entity_id, state, stage, account, account_level, account_code,
                account_name, function_code, function_name, subfunction_code, subfunction_name,
                account_id),
            chr(65533)
        ) THEN 'encoding' END
    ) AS failed_checks
FROM {{stored_rows_with_rules}}
WHERE failed_checks <> ''
