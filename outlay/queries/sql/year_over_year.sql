-- Each entity's functions beside the year before, with unpaid money accumulated.
WITH totals AS (SELECT * FROM {{entity_function_totals}} WHERE fiscal_year BETWEEN 2020 AND 2024)
SELECT this.entity_id, this.function_code, this.fiscal_year,
    this.committed, this.paid, this.execution_rate,
    earlier.paid AS previous_paid,
    earlier.execution_rate AS previous_rate,
    CASE WHEN earlier.paid > 0
        THEN (this.paid - earlier.paid)::DOUBLE / earlier.paid::DOUBLE * 100 END AS paid_growth_pct,
    sum(this.committed - this.paid)
        OVER (PARTITION BY this.entity_id, this.function_code ORDER BY this.fiscal_year)
        AS cumulative_unpaid
FROM totals AS this
LEFT JOIN totals AS earlier
    ON earlier.entity_id = this.entity_id AND earlier.function_code = this.function_code
    AND earlier.fiscal_year = this.fiscal_year - 1
