SELECT 'report' AS kind, nivel_gobierno, ubigeo, tipo_gasto, acti_proy,
    'https://budget.example/report?_uhc=yes&0=&' || address || spend || '&y=2025' || ap
        || '&cpage=1&psize=400&of=col2&od=1' AS url
FROM site_addresses,
    (VALUES ('c', '&30='), ('f', '&8=')) AS spend_types (tipo_gasto, spend),
    (VALUES ('1', ''), ('2', '&ap=Proyecto'), ('3', '&ap=Actividad')) AS modes (acti_proy, ap)
WHERE address IS NOT NULL
UNION ALL
SELECT 'listing', 'M', ubigeo, NULL, NULL,
    'https://budget.example/report?_uhc=yes&0=&' || address || '&7=&y=2025&cpage=1&psize=400'
FROM site_addresses
WHERE nivel_gobierno = 'M' AND length(ubigeo) = 4
