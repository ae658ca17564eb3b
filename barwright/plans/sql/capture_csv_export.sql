-- uses: judged_points
SELECT replace(symbol, '/', '_') AS file_name, interval_code, ts, open, high, low, close, NULL::DOUBLE AS volume
FROM judged_points
QUALIFY capture_id = max(capture_id) OVER (PARTITION BY symbol, interval_code) AND reason IS NULL
