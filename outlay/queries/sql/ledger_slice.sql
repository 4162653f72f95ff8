-- The lines of subfunction 031.
SELECT * FROM {{classify_accounts}} WHERE subfunction_code = '031'
