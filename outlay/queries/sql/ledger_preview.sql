-- The first five classified rows in the order of all columns.
SELECT * FROM {{classify_accounts}} ORDER BY ALL NULLS LAST LIMIT 5
