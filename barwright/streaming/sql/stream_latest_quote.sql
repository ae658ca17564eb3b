-- uses: last_feed_deliveries
WITH newest AS (
    SELECT symbol, exchange, interval_code, ts, close, lead(ts) OVER w AS prev_ts, lead(close) OVER w AS prev_close
    FROM last_feed_deliveries
    WINDOW w AS (PARTITION BY symbol, exchange, interval_code ORDER BY ts DESC)
    QUALIFY row_number() OVER w = 1
)
SELECT *,
       CASE WHEN prev_close <> 0 THEN round_even((close - prev_close) * 1e6, 0) / 1e6 + 0.0 END AS close_change,
       round_even((close - prev_close) / nullif(prev_close, 0) * 100 * 1e6, 0) / 1e6 + 0.0 AS close_change_pct
FROM newest
