-- uses: looked_up_cells as known_cells, model_inputs
SELECT * EXCLUDE (ts) FROM model_inputs
