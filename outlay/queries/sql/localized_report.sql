-- The entity ranking as Brazilian display text.
SELECT entity_name, state, entity_id,
    rate_rank || 'º/' || count(*) OVER () AS rank_text,
    regexp_replace(replace(printf('%.1f', execution_pct), '.', ','), '^-(0,0)$', '\1') || '%'
        AS pct_text,
    'R$ ' || replace(format('{:,}', round_even(paid_per_capita, 0)::BIGINT), ',', '.')
        AS per_capita_text,
    if(committed < 0, '-', '') || replace(format('{:,}', trunc(abs(committed))::BIGINT), ',', '.')
        || ',' || right(committed::VARCHAR, 2) AS committed_text,
    if(paid < 0, '-', '') || replace(format('{:,}', trunc(abs(paid))::BIGINT), ',', '.')
        || ',' || right(paid::VARCHAR, 2) AS paid_text
FROM {{entity_ranking}}
