-- uses: daily_features
WITH misses AS (
  SELECT level, unit, n - lag_7::BIGINT AS naive, 7 * n - greatest(round(7 * roll_7), 0)::BIGINT AS sevenths
  FROM daily_features WHERE split = 'test'
), cents AS (
  SELECT level, unit, count(*) AS test_days,
    round_even(100 * sum(abs(naive)) / count(*), 0) AS naive_mae,
    round_even(sqrt(10000 * sum(naive * naive) / count(*)), 0) AS naive_rmse,
    round_even(100 * sum(abs(sevenths)) / (7 * count(*)), 0) AS mean_mae,
    round_even(sqrt(10000 * sum(sevenths * sevenths) / (49 * count(*))), 0) AS mean_rmse
  FROM misses GROUP BY ALL
)
SELECT level, unit, test_days, naive_mae / 100 AS baseline_mae, naive_rmse / 100 AS baseline_rmse,
  mean_mae / 100 AS model_mae, mean_rmse / 100 AS model_rmse,
  round_even(10000 * (naive_mae - mean_mae) / nullif(naive_mae, 0), 0) / 100 AS mae_gain_pct,
  round_even(10000 * (naive_rmse - mean_rmse) / nullif(naive_rmse, 0), 0) / 100 AS rmse_gain_pct
FROM cents
