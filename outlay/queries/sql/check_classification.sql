-- Labels that the classification gate rejects.
WITH faults AS (
    SELECT account,
        CASE WHEN account_level = 'unclassified' THEN 'unclassified'
            WHEN account_level IN ('subfunction', 'residual') AND function_name IS NULL
                THEN 'unknown_function' END AS fault
    FROM {{classify_accounts}}
)
SELECT check_name, count(fault) AS violations, count(fault) = 0 AS passed,
    coalesce(array_to_string(list_sort(list_distinct(list(account)))[:10], ', '), '') AS examples
FROM (VALUES ('unclassified'), ('unknown_function')) AS checks (check_name)
LEFT JOIN faults ON fault = check_name
GROUP BY ALL
