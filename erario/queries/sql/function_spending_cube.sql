SELECT anio, nivel_gobierno, department, codigo, acti_proy,
    count(DISTINCT (nivel_gobierno, ubigeo)) AS n_governments,
    coalesce(sum(pim), 0)::BIGINT AS pim,
    coalesce(sum(devengado), 0)::BIGINT AS devengado,
    coalesce(sum(girado), 0)::BIGINT AS girado
FROM (SELECT *, substr(ubigeo, 1, 2) AS department FROM current_rows)
WHERE tipo_gasto = 'f' AND acti_proy IN ('2', '3') AND codigo IS NOT NULL
    AND (nivel_gobierno = 'R' OR nivel_gobierno = 'M' AND length(ubigeo) = 6)
GROUP BY anio, CUBE (nivel_gobierno, department, codigo, acti_proy)
