-- The well-formed landed lines that pass classification.
WITH raw_ledger AS (SELECT * FROM {{parse_landed_files}} WHERE NOT is_malformed)
SELECT * FROM {{classify_accounts}}
WHERE account_level = 'total' OR function_name IS NOT NULL
