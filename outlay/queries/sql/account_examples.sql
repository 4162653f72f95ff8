-- The first five labels of each level.
SELECT DISTINCT account_level,
    dense_rank() OVER (PARTITION BY account_level ORDER BY account NULLS LAST) AS example_no,
    account, account_code, account_name, function_code, function_name
FROM {{classify_accounts}}
QUALIFY example_no <= 5
