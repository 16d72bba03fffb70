WITH checked AS (
    SELECT id, ubigeo, anio, unnest([
        CASE WHEN NOT (nivel_gobierno = 'R' AND ubigeo IN (SELECT ubigeo FROM regional_entities)
            OR nivel_gobierno = 'M' AND ubigeo IN (SELECT ubigeo FROM places)) THEN 'unknown_place' END,
        CASE WHEN codigo IS NULL
            OR tipo_gasto = 'c' AND NOT regexp_full_match(codigo, '[0-9]{4}')
            OR tipo_gasto = 'f' AND NOT regexp_full_match(codigo, '[0-9]{2}') THEN 'bad_code' END,
        CASE WHEN coalesce(descri, '') = '' THEN 'no_label' END,
        CASE WHEN pia IS NULL OR pim IS NULL OR certi IS NULL OR comp_anua IS NULL OR eje_aten_comp_men IS NULL
            OR devengado IS NULL OR girado IS NULL OR avance IS NULL THEN 'null_number' END,
        CASE WHEN pia < 0 OR pim < 0 OR certi < 0 OR comp_anua < 0 OR eje_aten_comp_men < 0
            OR devengado < 0 OR girado < 0 THEN 'negative_amount' END,
        CASE WHEN certi > pim OR comp_anua > certi OR eje_aten_comp_men > comp_anua
            OR devengado > eje_aten_comp_men OR girado > devengado THEN 'stage_order' END,
        CASE WHEN pim > 0 AND 2 * abs((avance * 10)::HUGEINT * pim - 1000 * devengado::HUGEINT) > pim
            THEN 'wrong_progress' END
    ]) AS rule
    FROM budget_facts
)
SELECT id, rule, ubigeo, anio FROM checked WHERE rule IS NOT NULL
