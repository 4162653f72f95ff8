-- Lines, late lines and faulty lines per filing day and state.
SELECT make_timestamp(epoch_us(filed_at))::DATE AS filed_on, state,
    count(*) AS line_count,
    count(*) FILTER (epoch_us(received_at) - epoch_us(filed_at) > 86_400_000_000) AS late_lines,
    count(*) FILTER (account_level = 'unclassified') AS unclassified_lines,
    count(*) FILTER (is_incomplete) AS incomplete_lines
FROM {{classified_filing_lines}}
GROUP BY ALL
