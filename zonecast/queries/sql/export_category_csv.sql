-- uses: export_cells
SELECT * EXCLUDE (risk_index) FROM export_cells WHERE category <> 'Todos'
