SELECT nivel_gobierno, ubigeo, tipo_gasto, acti_proy, anio::SMALLINT AS anio,
    'https://budget.example/report?_uhc=yes&0=&' || address || spend || '&y=' || anio
        || CASE WHEN nivel_gobierno = 'R' AND acti_proy = '1' THEN '' ELSE ap END
        || '&cpage=1&psize=400' AS url
FROM site_addresses,
    (VALUES ('c', '&30='), ('f', '&8=')) AS spend_types (tipo_gasto, spend),
    (VALUES ('1', '&ap='), ('2', '&ap=Proyecto'), ('3', '&ap=Actividad')) AS modes (acti_proy, ap),
    range(2016, 2025) AS years (anio)
