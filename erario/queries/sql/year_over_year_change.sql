WITH this_year AS (
    SELECT nivel_gobierno, ubigeo, anio, codigo, coalesce(devengado, 0) AS spent
    FROM current_rows
    WHERE tipo_gasto = 'f' AND acti_proy = '1' AND codigo IS NOT NULL
), year_before AS (
    SELECT nivel_gobierno, ubigeo, (anio + 1)::SMALLINT AS anio, codigo, spent AS spent_before FROM this_year
), comparable AS (
    SELECT nivel_gobierno, ubigeo, anio FROM this_year
    INTERSECT
    SELECT nivel_gobierno, ubigeo, anio FROM year_before
), paired AS (
    SELECT * FROM this_year FULL JOIN year_before USING (nivel_gobierno, ubigeo, anio, codigo)
)
SELECT nivel_gobierno, ubigeo, anio, codigo,
    CASE WHEN spent_before IS NULL THEN 'new' WHEN spent IS NULL THEN 'dropped' ELSE 'continued' END AS status,
    coalesce(spent, 0) AS devengado,
    coalesce(spent_before, 0) AS previous_devengado,
    CASE WHEN spent_before > 0 THEN 100 * (coalesce(spent, 0) - spent_before)::DOUBLE / spent_before END AS growth_pct
FROM paired JOIN comparable USING (nivel_gobierno, ubigeo, anio)
