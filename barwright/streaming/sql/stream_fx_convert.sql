-- uses: last_feed_deliveries
WITH rate_series AS (
    SELECT symbol, exchange FROM series WHERE series_id = 1
), rates AS (
    SELECT ts::DATE AS rate_day, arg_max(close, ts) AS rate
    FROM last_feed_deliveries SEMI JOIN rate_series USING (symbol, exchange)
    WHERE interval_code = 'Day'
    GROUP BY ALL
)
SELECT symbol, exchange, interval_code, ts, close, rate, close * rate AS close_thb
FROM last_feed_deliveries ANTI JOIN rate_series USING (symbol, exchange) LEFT JOIN rates ON rate_day = ts::DATE
