-- Every day's moving-average prediction and raw Poisson band.
-- uses: daily_features
SELECT level, unit, event_date, split, n, greatest(roll_7, 0) AS pred,
  greatest(roll_28, 0) - sqrt(greatest(roll_28, 0)) AS raw_lo,
  greatest(roll_28, 0) + sqrt(greatest(roll_28, 0)) AS raw_hi
FROM daily_features
