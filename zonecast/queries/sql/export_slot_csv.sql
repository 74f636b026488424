-- uses: export_cells
SELECT * EXCLUDE (category) FROM export_cells WHERE category = 'Todos'
