-- The function codes and names in use.
SELECT DISTINCT function_code, function_name
FROM {{classify_accounts}}
WHERE account_level = 'function'
ORDER BY function_code
