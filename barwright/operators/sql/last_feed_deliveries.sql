-- uses: usable_feed_rows
SELECT * FROM usable_feed_rows
QUALIFY row_number() OVER (PARTITION BY symbol, exchange, interval_code, ts ORDER BY seq DESC) = 1
