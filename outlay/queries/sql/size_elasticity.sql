-- Least-squares lines of ln(paid) on ln(population).
SELECT fiscal_year, function_code, count(*) AS observations,
    regr_slope(ln(paid::DOUBLE), ln(population)) AS elasticity,
    regr_intercept(ln(paid::DOUBLE), ln(population)) AS intercept,
    CASE WHEN count(DISTINCT paid) > 1
        THEN regr_r2(ln(paid::DOUBLE), ln(population)) END AS r_squared
FROM {{entity_function_totals}}
WHERE fiscal_year BETWEEN 2020 AND 2024 AND paid > 0 AND population > 0
GROUP BY ALL
HAVING count(*) >= 10 AND count(DISTINCT population) > 1
