-- Every government with the part of a URL that names it; null for a district without a code.
SELECT 'R' AS nivel_gobierno, ubigeo, '1=R&2=99&3=' || pliego AS address
FROM regional_entities
UNION ALL
SELECT 'M', ubigeo,
    '1=M&37=M&5=' || substr(ubigeo, 1, 2) || '&6=' || substr(ubigeo, 3, 2)
        || CASE WHEN length(ubigeo) = 4 THEN '' ELSE '&7=' || nullif(code, '') END
FROM places LEFT JOIN district_codes USING (ubigeo)
WHERE length(ubigeo) IN (4, 6)
