WITH budgets AS (
    SELECT anio, acti_proy, sum(pim) AS budget
    FROM current_rows
    WHERE nivel_gobierno = 'M' AND length(ubigeo) = 6 AND tipo_gasto = 'f'
    GROUP BY anio, acti_proy, ubigeo
    HAVING sum(pim) > 0
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY anio, acti_proy ORDER BY budget) AS k,
        count(*) OVER (PARTITION BY anio, acti_proy) AS n
    FROM budgets
)
SELECT anio, acti_proy, n AS n_districts, sum(budget)::BIGINT AS total_pim,
    median(budget::DOUBLE) AS median_pim,
    sum((2 * k - n - 1) * budget)::DOUBLE / (n * sum(budget)) AS gini,
    100 * (sum(budget) FILTER (WHERE n - k < ceil(n / 10)))::DOUBLE / sum(budget) AS top_tenth_pct
FROM ranked
GROUP BY anio, acti_proy, n
