WITH centred AS (
    SELECT *, (avance * 10)::DOUBLE AS tenths, count(*) OVER peers AS n_peers,
        median((avance * 10)::DOUBLE) OVER peers AS middle
    FROM current_rows
    WHERE nivel_gobierno = 'M' AND length(ubigeo) = 6 AND tipo_gasto = 'f'
        AND codigo IS NOT NULL AND avance IS NOT NULL AND pim > 0
    WINDOW peers AS (PARTITION BY anio, acti_proy, codigo)
), spread AS (
    SELECT *, median(abs(tenths - middle)) OVER (PARTITION BY anio, acti_proy, codigo) AS deviation
    FROM centred
)
SELECT id, ubigeo, anio, acti_proy, codigo, avance,
    middle / 10 AS median_avance, deviation / 10 AS mad, (tenths - middle) / deviation AS score
FROM spread
WHERE n_peers >= 10 AND deviation > 0 AND abs(tenths - middle) > 5 * deviation
