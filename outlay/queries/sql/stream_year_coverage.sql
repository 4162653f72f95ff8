-- The entities that first filed each fiscal year on each day.
WITH joiners AS (
    SELECT fiscal_year, entity_id, make_timestamp(epoch_us(min(filed_at)))::DATE AS filed_on
    FROM filing_lines
    GROUP BY ALL
)
SELECT fiscal_year, filed_on, count(*) AS new_entities,
    (sum(count(*)) OVER (PARTITION BY fiscal_year ORDER BY filed_on))::BIGINT AS entities_so_far
FROM joiners
GROUP BY fiscal_year, filed_on
