WITH agreed_labels AS (
    SELECT tipo_gasto, codigo, anio, descri AS label
    FROM current_rows
    WHERE descri <> ''
    GROUP BY tipo_gasto, codigo, anio, descri
    QUALIFY row_number() OVER (PARTITION BY tipo_gasto, codigo, anio ORDER BY count(*) DESC, descri) = 1
)
SELECT tipo_gasto, codigo, anio, label,
    count(*) AS n_lines,
    count(*) FILTER (WHERE descri = label) AS n_agreeing,
    count(DISTINCT nullif(descri, '')) AS n_spellings,
    count(DISTINCT (nivel_gobierno, ubigeo)) AS n_governments
FROM current_rows LEFT JOIN agreed_labels USING (tipo_gasto, codigo, anio)
WHERE codigo <> ''
GROUP BY tipo_gasto, codigo, anio, label
