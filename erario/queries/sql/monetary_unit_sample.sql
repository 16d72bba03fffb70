WITH lines AS (
    SELECT id, anio, nivel_gobierno, ubigeo, codigo, devengado,
        (sum(devengado) OVER (PARTITION BY anio ORDER BY nivel_gobierno, ubigeo, codigo NULLS FIRST))::BIGINT
            AS running_total
    FROM current_rows
    WHERE tipo_gasto = 'c' AND acti_proy = '1' AND devengado > 0
), points AS (
    SELECT anio, (2 * k - 1) * spent // 400 + 1 AS point
    FROM (SELECT anio, sum(devengado) AS spent FROM lines GROUP BY anio), range(1, 201) AS draws (k)
)
SELECT lines.*, count(*)::INTEGER AS n_hits
FROM lines JOIN points ON lines.anio = points.anio AND point > running_total - devengado AND point <= running_total
GROUP BY ALL
