WITH served AS (
    SELECT DISTINCT ubigeo, tipo_gasto FROM budget_facts WHERE anio BETWEEN 2016 AND 2023
), missed AS (
    SELECT *, trim(codigo_ubigeo, ' ') AS place, lower(trim(cp, ' ')) AS spend
    FROM lookup_calls
    WHERE NOT EXISTS (SELECT 1 FROM served WHERE ubigeo = codigo_ubigeo AND tipo_gasto = cp)
)
SELECT call_id, codigo_ubigeo, cp,
    CASE WHEN ubigeo IS NOT NULL THEN 'mistyped'
        WHEN codigo_ubigeo IS NULL OR cp IS NULL THEN 'null_argument'
        WHEN spend NOT IN ('c', 'f') THEN 'unknown_spend_type'
        ELSE 'no_figures' END AS reason,
    ubigeo AS suggested_ubigeo, tipo_gasto AS suggested_cp
FROM missed
LEFT JOIN served ON ubigeo = CASE WHEN length(place) % 2 = 1 THEN '0' || place ELSE place END AND tipo_gasto = spend
