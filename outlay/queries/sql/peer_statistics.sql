-- Medians and means over the focus entity's peers.
SELECT fiscal_year, function_name, count(*) AS peer_cells,
    median(execution_rate) AS median_rate, avg(execution_rate) AS mean_rate,
    median(paid_per_capita) AS median_per_capita, avg(paid_per_capita) AS mean_per_capita
FROM {{function_execution}}
WHERE NOT is_partial_year AND function_name IN ('Saúde', 'Educação') AND entity_id <> '0000007'
GROUP BY ALL
