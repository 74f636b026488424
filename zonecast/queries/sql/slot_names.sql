-- The 42 weekdays and bands with their labels.
SELECT (slot // 6)::INTEGER AS dow, (slot % 6)::INTEGER AS band,
  ['Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado', 'Domingo'][dow + 1] AS day_label,
  ['LUN', 'MAR', 'MIÉ', 'JUE', 'VIE', 'SÁB', 'DOM'][dow + 1] AS short_day_label,
  ['00-04', '04-08', '08-12', '12-16', '16-20', '20-24'][band + 1] AS band_label
FROM range(42) AS slots(slot)
