WITH RECURSIVE categories AS (
    SELECT * FROM current_rows WHERE tipo_gasto = 'c' AND regexp_full_match(codigo, '[0-9]{4}')
), spellings AS (
    SELECT DISTINCT codigo, descri FROM categories WHERE descri <> ''
), reachable (codigo, reached) AS (
    SELECT DISTINCT codigo, codigo FROM categories
    UNION
    SELECT reachable.codigo, there.codigo
    FROM reachable
    JOIN spellings AS here ON here.codigo = reachable.reached
    JOIN spellings AS there ON there.descri = here.descri
), codes AS (
    SELECT codigo, min(anio) AS first_year, max(anio) AS last_year,
        coalesce(sum(devengado) FILTER (WHERE acti_proy = '1'), 0) AS spent
    FROM categories
    GROUP BY codigo
)
SELECT codigo, lineage, count(*) OVER (PARTITION BY lineage) AS n_codes, first_year, last_year,
    (sum(spent) OVER (PARTITION BY lineage))::BIGINT AS lineage_devengado
FROM codes JOIN (SELECT codigo, min(reached) AS lineage FROM reachable GROUP BY codigo) USING (codigo)
