-- uses: capture_csv_export
SELECT series_id, ts, count(*) AS n_rows, count(DISTINCT (open, high, low, close)) > 1 AS conflicts,
       min(open) AS open, min(high) AS high, min(low) AS low, min(close) AS close, min(volume) AS volume
FROM capture_csv_export f JOIN series s ON file_name = replace(symbol, '/', '_')
WHERE source = 'TE' AND f.interval_code = CASE WHEN s.interval_code = 'Day' THEN '1d' ELSE '1w' END
GROUP BY series_id, ts
