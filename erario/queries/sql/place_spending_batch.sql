SELECT DISTINCT call_id, anio AS ano_eje, nivel_gobierno AS tipo_gobierno, codigo AS code, descri AS descr,
    try_cast(acti_proy AS INTEGER) AS tip_act_proy, pim, devengado AS dev, girado AS gir
FROM lookup_calls JOIN budget_facts ON ubigeo = codigo_ubigeo AND tipo_gasto = cp
WHERE anio BETWEEN 2016 AND 2023
