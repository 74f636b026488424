-- uses: poisson_bands, conformal_offset
SELECT level, unit, event_date, n, pred, raw_lo, raw_hi,
  greatest(raw_lo - o.conformal_offset, 0) AS p10, raw_hi + o.conformal_offset AS p90
FROM poisson_bands JOIN conformal_offset o USING (level, unit) WHERE split = 'test'
