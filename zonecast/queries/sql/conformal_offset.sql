-- uses: poisson_bands
WITH scored AS (
  SELECT level, unit, count(*) AS m, list_sort(list(greatest(raw_lo - n, n - raw_hi))) AS scores,
    least((4 * (count(*) + 1) + 4) // 5, count(*)) AS k
  FROM poisson_bands WHERE split = 'calibration' GROUP BY level, unit
), placed AS (
  SELECT *, k * (m - 1) // m + 1 AS below, k * (m - 1) % m / m AS fraction FROM scored
)
SELECT level, unit, m AS calibration_days, k / m AS quantile_level,
  (1 - fraction) * scores[below] + fraction * scores[least(below + 1, m)] AS conformal_offset
FROM placed
