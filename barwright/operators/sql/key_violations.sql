WITH all_series AS (
    SELECT name, symbol, exchange, interval_code, currency, unit, note, source FROM series
    UNION ALL
    SELECT name, symbol, exchange, interval_code, currency, unit, note, source FROM series_requests
), all_bars AS (
    SELECT series_id, ts FROM bars UNION ALL SELECT series_id, ts FROM loader_rows
), cells AS (
    SELECT unnest(['name', 'symbol', 'exchange', 'interval_code', 'currency', 'unit', 'note', 'source']) AS subject,
           unnest([name, symbol, exchange, interval_code, currency, unit, note, source]) AS content,
           unnest([128, 64, 64, 16, 100, 100, 256, 32]) AS longest
    FROM all_series
), keys AS (
    SELECT 'series' AS table_name, 'unique' AS rule,
           [rtrim(lower(symbol), ' '), rtrim(lower(exchange), ' '), rtrim(lower(interval_code), ' ')] AS parts
    FROM all_series
    UNION ALL SELECT 'series', 'primary_key', [series_id::VARCHAR] FROM series
    UNION ALL SELECT 'bars', 'unique', [series_id::VARCHAR, strftime(ts, '%Y-%m-%d %H:%M:%S.%f')] FROM all_bars
    UNION ALL SELECT 'bars', 'primary_key', [bar_id] FROM bars
)
SELECT table_name, rule, array_to_string(parts, '|') AS subject, count(*) AS n_rows
FROM keys WHERE list_count(parts) = len(parts) GROUP BY table_name, rule, parts HAVING count(*) > 1
UNION ALL
SELECT 'series', 'not_null', subject, count(*)
FROM cells WHERE content IS NULL AND subject IN ('name', 'symbol', 'exchange', 'interval_code') GROUP BY subject
UNION ALL
SELECT 'series', 'length', subject, count(*) FROM cells WHERE length(content) > longest GROUP BY subject
UNION ALL
SELECT 'bars', 'not_null', 'series_id', count(*) FROM all_bars WHERE series_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'bars', 'not_null', 'ts', count(*) FROM all_bars WHERE ts IS NULL HAVING count(*) > 0
