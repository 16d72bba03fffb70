SELECT nivel_gobierno, ubigeo, anio, count(*) AS n_lines, sum(n_loads)::BIGINT AS n_rows_seen,
    coalesce(sum(pim), 0)::BIGINT AS pim,
    coalesce(sum(devengado), 0)::BIGINT AS devengado,
    coalesce(sum(girado), 0)::BIGINT AS girado,
    max(id) AS last_id
FROM current_rows
WHERE tipo_gasto = 'f' AND acti_proy = '1'
GROUP BY nivel_gobierno, ubigeo, anio
