-- uses: daily_moves
SELECT y.series_id, count(*) AS n_days, regr_intercept(y.log_return, x.log_return) AS alpha,
       regr_slope(y.log_return, x.log_return) AS beta, pow(corr(y.log_return, x.log_return), 2) AS r_squared
FROM daily_moves y JOIN daily_moves x ON x.bar_day = y.bar_day AND x.series_id = 1
WHERE y.series_id NOT IN (1, 2)
GROUP BY y.series_id
HAVING count(*) >= 20 AND count(DISTINCT y.log_return) > 1 AND count(DISTINCT x.log_return) > 1
