SELECT ubigeo, substr(ubigeo, 1, 2) AS department, substr(ubigeo, 1, 4) AS province, entry.code,
    CASE
        WHEN listed.ubigeo IS NULL THEN 'not_listed'
        WHEN entry.ubigeo IS NULL THEN 'unmapped'
        WHEN coalesce(entry.code, '') = '' THEN 'empty_code'
        WHEN count(*) OVER (PARTITION BY substr(ubigeo, 1, 4), entry.code) > 1 THEN 'shared_code'
        ELSE 'ok'
    END AS status
FROM (SELECT ubigeo FROM places WHERE length(ubigeo) = 6) AS listed
FULL JOIN district_codes AS entry USING (ubigeo)
