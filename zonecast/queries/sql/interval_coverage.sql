-- uses: prediction_interval
SELECT level, unit, count(*) AS test_days,
  round_even(1000 * count(*) FILTER (raw_lo - n <= 1e-9 AND n - raw_hi <= 1e-9) / count(*), 0) / 10
    AS raw_coverage_pct,
  round_even(1000 * count(*) FILTER (p10 - n <= 1e-9 AND n - p90 <= 1e-9) / count(*), 0) / 10 AS coverage_pct
FROM prediction_interval GROUP BY ALL
