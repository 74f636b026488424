-- uses: daily_features
SELECT level, unit, event_date, n, lag_7::BIGINT AS baseline, n - lag_7::BIGINT AS residual
FROM daily_features WHERE split = 'test'
