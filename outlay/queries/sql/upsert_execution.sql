-- The function figures that the filings change.
WITH merged AS {{merge_refilings}},
    earlier AS {{entity_function_totals}},
    later AS (WITH raw_ledger AS (FROM merged) FROM {{entity_function_totals}})
SELECT fiscal_year, entity_id, function_code,
    CASE WHEN earlier.paid IS NULL THEN 'inserted' WHEN later.paid IS NULL THEN 'deleted'
        ELSE 'updated' END AS change_kind,
    earlier.committed AS old_committed, earlier.paid AS old_paid,
    later.committed AS new_committed, later.paid AS new_paid
FROM earlier
FULL JOIN later USING (fiscal_year, entity_id, function_code)
WHERE earlier.committed IS DISTINCT FROM later.committed OR earlier.paid IS DISTINCT FROM later.paid
