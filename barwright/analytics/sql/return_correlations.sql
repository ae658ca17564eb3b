-- uses: daily_moves
WITH pairs AS (
    SELECT a.series_id, b.series_id AS peer_id, count(*) AS n_days, round(corr(a.log_return, b.log_return), 6) AS correlation
    FROM daily_moves a JOIN daily_moves b USING (exchange, bar_day)
    WHERE a.series_id <> b.series_id
    GROUP BY ALL
    HAVING count(*) >= 30 AND min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return)
)
SELECT series_id, (row_number() OVER (PARTITION BY series_id ORDER BY correlation DESC, peer_id))::INTEGER AS place,
       peer_id, n_days, correlation
FROM pairs
QUALIFY place <= 3
