-- Each stored row with the lists of total rules and null rules that it breaks.
WITH labelled AS (
    SELECT *,
        account IN ('Despesas Exceto Intraorçamentárias', 'Despesas Intraorçamentárias') IS TRUE
            AS has_total_label,
        account_level = 'total' AS is_total,
        account_level IN ('function', 'subfunction', 'residual') AS is_coded,
        account_level = 'subfunction' AS is_sub
    FROM stored_ledger
)
SELECT * EXCLUDE (has_total_label, is_total, is_coded, is_sub),
    list_distinct([
        CASE WHEN has_total_label AND NOT is_total THEN 'total_label_other_level' END,
        CASE WHEN is_total AND NOT has_total_label THEN 'total_level_other_label' END
    ]) AS total_rules,
    list_distinct([
        CASE WHEN NOT is_total AND account_code IS NULL THEN 'account_code_missing' END,
        CASE WHEN is_coded AND function_code IS NULL THEN 'function_code_missing' END,
        CASE WHEN is_coded AND function_name IS NULL THEN 'function_name_missing' END,
        CASE WHEN is_sub AND subfunction_code IS NULL THEN 'subfunction_code_missing' END,
        CASE WHEN is_sub AND subfunction_name IS NULL THEN 'subfunction_name_missing' END,
        CASE WHEN NOT is_sub AND subfunction_code IS NOT NULL THEN 'subfunction_code_stray' END,
        CASE WHEN NOT is_sub AND subfunction_name IS NOT NULL THEN 'subfunction_name_stray' END
    ]) AS null_rules
FROM labelled
