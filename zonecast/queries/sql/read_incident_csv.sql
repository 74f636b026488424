-- uses: csv_records, missing_markers
SELECT file_id, source_year,
  cells[list_position(header, 'fecha')] AS fecha,
  cells[list_position(header, 'franja')] AS franja,
  cells[list_position(header, 'tipo')] AS tipo,
  cells[list_position(header, 'subtipo')] AS subtipo,
  cells[list_position(header, 'uso_arma')] AS uso_arma,
  cells[list_position(header, 'uso_moto')] AS uso_moto,
  cells[list_position(header, 'barrio')] AS barrio,
  cells[list_position(header, 'comuna')] AS comuna,
  cells[list_position(header, 'latitud')] AS latitud,
  cells[list_position(header, 'longitud')] AS longitud,
  cells[list_position(header, 'cantidad')] AS cantidad
FROM (
  SELECT r.file_id, r.source_year, h.fields AS header,
    [CASE WHEN NOT list_contains(r.markers, cell) THEN cell END FOR cell IN r.fields] AS cells
  FROM (SELECT *, (SELECT list(marker) FROM missing_markers) AS markers FROM csv_records) r
  JOIN csv_records h ON h.file_id = r.file_id AND h.record_no = 1
  WHERE r.record_no > 1
)
