SELECT DISTINCT anio AS ano_eje, nivel_gobierno AS tipo_gobierno, codigo AS code, descri AS descr,
    try_cast(acti_proy AS INTEGER) AS tip_act_proy, pim, devengado AS dev, girado AS gir
FROM budget_facts
WHERE ubigeo = '0731' AND tipo_gasto = 'c' AND anio BETWEEN 2016 AND 2023
ORDER BY ano_eje DESC
