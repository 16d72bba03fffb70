SELECT nivel_gobierno, ubigeo, tipo_gasto, anio, codigo,
    string_agg(acti_proy, '' ORDER BY acti_proy) AS modes,
    sum(CASE WHEN acti_proy = '1' THEN 1 ELSE -1 END * coalesce(pim, 0))::BIGINT AS pim_gap,
    sum(CASE WHEN acti_proy = '1' THEN 1 ELSE -1 END * coalesce(devengado, 0))::BIGINT AS devengado_gap,
    sum(CASE WHEN acti_proy = '1' THEN 1 ELSE -1 END * coalesce(girado, 0))::BIGINT AS girado_gap
FROM current_rows
WHERE acti_proy IN ('1', '2', '3')
GROUP BY nivel_gobierno, ubigeo, tipo_gasto, anio, codigo
HAVING pim_gap <> 0 OR devengado_gap <> 0 OR girado_gap <> 0
