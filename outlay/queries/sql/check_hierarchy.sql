-- Breaches of each hierarchy rule in the stored ledger.
WITH rules AS (
    SELECT unnest([
        'total_label_other_level', 'total_level_other_label', 'account_code_missing',
        'function_code_missing', 'function_name_missing', 'subfunction_code_missing',
        'subfunction_name_missing', 'subfunction_code_stray', 'subfunction_name_stray'
    ]) AS rule_name
), breaches AS (
    SELECT account, unnest(total_rules || null_rules) AS broken FROM {{stored_rows_with_rules}}
)
SELECT rule_name, count(broken) AS violations, count(broken) = 0 AS passed,
    coalesce(array_to_string(list_sort(list_distinct(list(account)))[:10], ', '), '') AS examples
FROM rules
LEFT JOIN breaches ON broken = rule_name
GROUP BY ALL
