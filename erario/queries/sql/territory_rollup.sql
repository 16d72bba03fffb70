WITH areas AS (
    SELECT anio, tier, substr(ubigeo, 1, width) AS area, count(DISTINCT ubigeo) AS n_districts,
        coalesce(sum(pim), 0)::BIGINT AS pim,
        coalesce(sum(devengado), 0)::BIGINT AS devengado,
        coalesce(sum(girado), 0)::BIGINT AS girado
    FROM current_rows,
        (VALUES ('district', 6), ('province', 4), ('department', 2), ('country', 0)) AS tiers (tier, width)
    WHERE nivel_gobierno = 'M' AND length(ubigeo) = 6 AND tipo_gasto = 'f' AND acti_proy = '1'
    GROUP BY anio, tier, area
)
SELECT child.*,
    CASE WHEN child.pim > 0 THEN 100 * child.devengado::DOUBLE / child.pim END AS execution_pct,
    CASE WHEN parent.pim > 0 THEN 100 * child.pim::DOUBLE / parent.pim END AS parent_pct
FROM areas AS child
LEFT JOIN areas AS parent
    ON child.tier <> 'country' AND parent.anio = child.anio AND parent.area = left(child.area, -2)
