SELECT * EXCLUDE (id, n_loads) FROM current_rows
