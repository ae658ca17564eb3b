SELECT replace(symbol, '/', '_') AS file_name, interval_code, ts, open, high, low, close, volume
FROM series JOIN bars USING (series_id)
WHERE ts IS NOT NULL
