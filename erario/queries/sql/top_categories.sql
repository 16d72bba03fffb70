SELECT nivel_gobierno, ubigeo, anio, (row_number() OVER by_size)::INTEGER AS pos, codigo, descri, devengado,
    100 * devengado::DOUBLE / sum(devengado) OVER budget AS share_pct,
    100 * (sum(devengado) OVER by_size)::DOUBLE / sum(devengado) OVER budget AS cumulative_pct
FROM current_rows
WHERE tipo_gasto = 'c' AND acti_proy = '1' AND devengado > 0
WINDOW budget AS (PARTITION BY nivel_gobierno, ubigeo, anio),
    by_size AS (PARTITION BY nivel_gobierno, ubigeo, anio ORDER BY devengado DESC, codigo NULLS LAST)
QUALIFY pos <= 5
