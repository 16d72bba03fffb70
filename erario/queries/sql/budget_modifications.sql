SELECT nivel_gobierno, ubigeo, anio,
    sum(opening)::BIGINT AS pia,
    sum(modified)::BIGINT AS pim,
    coalesce(sum(modified - opening) FILTER (WHERE modified > opening), 0)::BIGINT AS raised,
    coalesce(sum(opening - modified) FILTER (WHERE opening > modified), 0)::BIGINT AS cut,
    least(raised, cut) AS reallocated,
    count(*) FILTER (WHERE opening = 0 AND modified > 0) AS n_unplanned,
    count(*) FILTER (WHERE opening > 0 AND modified = 0) AS n_cancelled
FROM (SELECT *, coalesce(pia, 0) AS opening, coalesce(pim, 0) AS modified FROM current_rows)
WHERE tipo_gasto = 'c' AND acti_proy = '1'
GROUP BY nivel_gobierno, ubigeo, anio
