WITH marked AS (
    SELECT *,
        row_number() OVER (
            PARTITION BY nivel_gobierno, ubigeo, tipo_gasto, acti_proy, anio, codigo, descri,
                pia, pim, certi, comp_anua, eje_aten_comp_men, devengado, girado, avance
            ORDER BY id
        ) > 1 AS is_repeat
    FROM budget_facts
)
SELECT nivel_gobierno, anio,
    count(*) AS n_rows,
    count(DISTINCT ubigeo) AS n_places,
    count(DISTINCT (nivel_gobierno, ubigeo, tipo_gasto, acti_proy, anio)) AS n_requests,
    count(DISTINCT (nivel_gobierno, ubigeo, tipo_gasto, acti_proy, anio, codigo)) AS n_lines,
    count(*) FILTER (WHERE is_repeat) AS n_repeats,
    n_rows - n_lines - n_repeats AS n_revisions,
    count(*) FILTER (
        WHERE codigo IS NULL OR descri IS NULL OR pia IS NULL OR pim IS NULL OR certi IS NULL OR comp_anua IS NULL
            OR eje_aten_comp_men IS NULL OR devengado IS NULL OR girado IS NULL OR avance IS NULL
    ) AS n_incomplete
FROM marked
GROUP BY GROUPING SETS ((nivel_gobierno, anio), ())
