-- The focus entity's priority functions by subfunction.
SELECT * EXCLUDE (fiscal_year, entity_id, paid_rank)
FROM {{subfunction_share_all}}
WHERE fiscal_year = 2024 AND entity_id = '0000007' AND function_name IN ('Saúde', 'Educação')
ORDER BY function_name, paid DESC
