WITH weak AS (
    SELECT *, anio - dense_rank() OVER (PARTITION BY nivel_gobierno, ubigeo, codigo ORDER BY anio) AS streak
    FROM current_rows
    WHERE tipo_gasto = 'f' AND acti_proy = '2' AND codigo IS NOT NULL AND pim > 0 AND 2 * devengado::HUGEINT < pim
)
SELECT nivel_gobierno, ubigeo, codigo, min(anio) AS first_year, max(anio) AS last_year,
    count(*)::INTEGER AS n_years, sum(pim - devengado)::BIGINT AS unspent
FROM weak
GROUP BY nivel_gobierno, ubigeo, codigo, streak
HAVING count(*) >= 3
