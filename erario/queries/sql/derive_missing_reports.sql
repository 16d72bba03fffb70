WITH lines AS (
    SELECT * FROM current_rows WHERE acti_proy IN ('1', '2', '3')
), gaps AS (
    SELECT nivel_gobierno, ubigeo, tipo_gasto, anio, (6 - sum(DISTINCT acti_proy::INT))::VARCHAR AS missing
    FROM lines GROUP BY ALL HAVING count(DISTINCT acti_proy) = 2
), signed AS (
    SELECT *, CASE WHEN missing = '1' OR acti_proy = '1' THEN 1 ELSE -1 END AS sign
    FROM lines JOIN gaps USING (nivel_gobierno, ubigeo, tipo_gasto, anio)
), derived AS (
    SELECT nivel_gobierno, ubigeo, tipo_gasto, missing AS acti_proy, anio, codigo,
        coalesce(sum(sign * pia), 0)::BIGINT AS pia,
        coalesce(sum(sign * pim), 0)::BIGINT AS pim,
        coalesce(sum(sign * certi), 0)::BIGINT AS certi,
        coalesce(sum(sign * comp_anua), 0)::BIGINT AS comp_anua,
        coalesce(sum(sign * eje_aten_comp_men), 0)::BIGINT AS eje_aten_comp_men,
        coalesce(sum(sign * devengado), 0)::BIGINT AS devengado,
        coalesce(sum(sign * girado), 0)::BIGINT AS girado
    FROM signed GROUP BY nivel_gobierno, ubigeo, tipo_gasto, missing, anio, codigo
)
SELECT *, least(pia, pim, certi, comp_anua, eje_aten_comp_men, devengado, girado) >= 0 AS is_plausible
FROM derived
WHERE [pia, pim, certi, comp_anua, eje_aten_comp_men, devengado, girado] <> [0, 0, 0, 0, 0, 0, 0]
