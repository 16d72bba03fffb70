WITH sums AS (
    SELECT ubigeo, anio, coalesce(sum(pim), 0)::BIGINT AS pim, coalesce(sum(devengado), 0)::BIGINT AS devengado
    FROM current_rows
    WHERE nivel_gobierno = 'M' AND length(ubigeo) = 6 AND tipo_gasto = 'f' AND acti_proy = '2'
    GROUP BY ubigeo, anio
), rates AS (
    SELECT *,
        (sign(devengado) * ((2000 * abs(devengado::HUGEINT) + pim) // (2 * pim::HUGEINT)))::BIGINT AS execution_permille
    FROM sums
    WHERE pim > 0
), ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY anio ORDER BY execution_permille DESC) AS national_rank,
        rank() OVER (PARTITION BY anio, substr(ubigeo, 1, 2) ORDER BY execution_permille DESC) AS department_rank
    FROM rates
)
SELECT this_year.*, year_before.national_rank - this_year.national_rank AS places_gained
FROM ranked AS this_year
LEFT JOIN ranked AS year_before ON year_before.ubigeo = this_year.ubigeo AND year_before.anio = this_year.anio - 1
