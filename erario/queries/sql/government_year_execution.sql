WITH sums AS (
    SELECT nivel_gobierno, ubigeo, anio,
        coalesce(sum(pia) FILTER (WHERE acti_proy = '1'), 0)::BIGINT AS pia,
        coalesce(sum(pim) FILTER (WHERE acti_proy = '1'), 0)::BIGINT AS pim,
        coalesce(sum(certi) FILTER (WHERE acti_proy = '1'), 0)::BIGINT AS certi,
        coalesce(sum(comp_anua) FILTER (WHERE acti_proy = '1'), 0)::BIGINT AS comp_anua,
        coalesce(sum(eje_aten_comp_men) FILTER (WHERE acti_proy = '1'), 0)::BIGINT AS eje_aten_comp_men,
        coalesce(sum(devengado) FILTER (WHERE acti_proy = '1'), 0)::BIGINT AS devengado,
        coalesce(sum(girado) FILTER (WHERE acti_proy = '1'), 0)::BIGINT AS girado,
        coalesce(sum(pim) FILTER (WHERE acti_proy = '2'), 0)::BIGINT AS project_pim
    FROM current_rows
    WHERE tipo_gasto = 'f'
    GROUP BY nivel_gobierno, ubigeo, anio
    HAVING bool_or(acti_proy = '1')
)
SELECT * EXCLUDE (project_pim),
    CASE WHEN pim > 0 THEN 100 * devengado::DOUBLE / pim END AS execution_pct,
    devengado - girado AS unpaid,
    CASE WHEN pim > 0 THEN 100 * project_pim::DOUBLE / pim END AS project_pct
FROM sums
