SELECT series_id, symbol, exchange, interval_code, last_success, retry_max, source
FROM series
WHERE is_active
