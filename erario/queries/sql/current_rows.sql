-- The highest-id row of every budget line. Other statements read it under this name.
SELECT *, count(*) OVER line AS n_loads
FROM budget_facts
WINDOW line AS (PARTITION BY nivel_gobierno, ubigeo, tipo_gasto, acti_proy, anio, codigo)
QUALIFY id = max(id) OVER line
