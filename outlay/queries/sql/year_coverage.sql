-- Rows, entities and states per year.
SELECT fiscal_year, count(*) AS row_count,
    count(DISTINCT entity_id) AS entities, count(DISTINCT state) AS states,
    coalesce(sum(amount), 0) AS amount_checksum,
    count(DISTINCT entity_id) < max(count(DISTINCT entity_id)) OVER () AS is_partial_year
FROM raw_ledger
GROUP BY fiscal_year
