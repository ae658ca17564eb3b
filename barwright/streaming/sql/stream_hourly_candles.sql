-- uses: last_feed_deliveries
SELECT symbol, exchange, interval_code, date_trunc('hour', ts) AS hour_start, count(*) AS n_bars,
       arg_min(open, ts) AS open, max(high) AS high, min(low) AS low, arg_max(close, ts) AS close, sum(volume) AS volume
FROM last_feed_deliveries
WHERE interval_code IN ('1', '3', '5', '15', '30')
GROUP BY ALL
