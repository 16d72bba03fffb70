SELECT nivel_gobierno, ubigeo, acti_proy, anio,
    count(*) FILTER (WHERE tipo_gasto = 'c') AS n_categories,
    count(*) FILTER (WHERE tipo_gasto = 'f') AS n_functions,
    sum(CASE WHEN tipo_gasto = 'c' THEN 1 ELSE -1 END * coalesce(pim, 0))::BIGINT AS pim_gap,
    sum(CASE WHEN tipo_gasto = 'c' THEN 1 ELSE -1 END * coalesce(devengado, 0))::BIGINT AS devengado_gap,
    CASE
        WHEN n_categories = 0 OR n_functions = 0 THEN 'one_sided'
        WHEN pim_gap = 0 AND devengado_gap = 0 THEN 'match'
        WHEN n_categories >= 400 OR n_functions >= 400 THEN 'maybe_truncated'
        ELSE 'mismatch'
    END AS status
FROM current_rows
WHERE tipo_gasto IN ('c', 'f')
GROUP BY nivel_gobierno, ubigeo, acti_proy, anio
