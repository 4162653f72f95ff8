-- Each filing line with the first reason to reject it.
SELECT line_id, filing_id, account_level, function_code, function_name, amount,
    CASE WHEN account_level = 'unclassified' THEN 'unclassified'
        WHEN account_level <> 'total' AND function_name IS NULL THEN 'unknown_function'
        WHEN is_incomplete THEN 'missing_value'
        WHEN contains(concat(institution, entity_id, state, stage, account, account_id), chr(65533))
            THEN 'broken_text' END AS reject_reason
FROM {{classified_filing_lines}}
