WITH loads AS (
    SELECT *, [pia, pim, certi, comp_anua, eje_aten_comp_men, devengado, girado] AS amounts,
        (nivel_gobierno, ubigeo, tipo_gasto, acti_proy, anio, codigo) AS line
    FROM budget_facts
), changes AS (
    SELECT *, amounts IS DISTINCT FROM lag(amounts) OVER (PARTITION BY line ORDER BY id) AS is_change
    FROM loads
), numbered AS (
    SELECT *, (sum(is_change::INTEGER) OVER (PARTITION BY line ORDER BY id))::INTEGER AS version
    FROM changes
)
SELECT min(id) AS from_id, lead(min(id)) OVER (PARTITION BY line ORDER BY version) AS to_id,
    nivel_gobierno, ubigeo, tipo_gasto, acti_proy, anio, codigo, version, count(*) AS n_loads, pim, devengado, girado
FROM numbered
GROUP BY line, nivel_gobierno, ubigeo, tipo_gasto, acti_proy, anio, codigo, version, pim, devengado, girado
