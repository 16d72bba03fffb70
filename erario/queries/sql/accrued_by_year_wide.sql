SELECT nivel_gobierno, ubigeo, tipo_gasto, acti_proy, codigo,
    first(descri ORDER BY anio DESC) FILTER (WHERE descri <> '') AS descri,
    first(devengado) FILTER (WHERE anio = 2016) AS dev_2016,
    first(devengado) FILTER (WHERE anio = 2017) AS dev_2017,
    first(devengado) FILTER (WHERE anio = 2018) AS dev_2018,
    first(devengado) FILTER (WHERE anio = 2019) AS dev_2019,
    first(devengado) FILTER (WHERE anio = 2020) AS dev_2020,
    first(devengado) FILTER (WHERE anio = 2021) AS dev_2021,
    first(devengado) FILTER (WHERE anio = 2022) AS dev_2022,
    first(devengado) FILTER (WHERE anio = 2023) AS dev_2023,
    coalesce(sum(devengado), 0)::BIGINT AS dev_total
FROM current_rows
WHERE anio BETWEEN 2016 AND 2023
GROUP BY nivel_gobierno, ubigeo, tipo_gasto, acti_proy, codigo
