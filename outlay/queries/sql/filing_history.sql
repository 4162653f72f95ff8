-- Every filing with its period of validity and its totals.
SELECT fiscal_year, entity_id, version_no, filing_id,
    filed_at AS valid_from,
    lead(filed_at) OVER (PARTITION BY fiscal_year, entity_id ORDER BY version_no) AS valid_to,
    is_last AS is_current,
    count(*) AS line_count, sum(committed) AS committed, sum(paid) AS paid
FROM {{filed_figures}}
GROUP BY fiscal_year, entity_id, version_no, filing_id, filed_at, is_last
