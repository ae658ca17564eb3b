SELECT series_id, name, symbol, exchange, interval_code, bar_id, ts, open, high, low, close, volume
FROM series LEFT JOIN bars USING (series_id)
