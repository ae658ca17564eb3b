WITH named AS (
    SELECT 'bars' AS table_name, 'id' AS kind, series_id::VARCHAR AS written FROM bars
    UNION ALL SELECT 'loader_rows', 'id', series_id::VARCHAR FROM loader_rows
    UNION ALL SELECT 'attempts', 'id', series_id::VARCHAR FROM attempts
    UNION ALL SELECT 'run_log', 'id', series_ref FROM run_log
    UNION ALL SELECT 'feed', 'listing', symbol || '|' || exchange FROM feed
    UNION ALL SELECT 'captures', 'symbol', symbol FROM captures
), known AS (
    SELECT unnest(['id', 'listing', 'symbol']) AS kind,
           unnest([series_id::VARCHAR, symbol || '|' || exchange, symbol]) AS written
    FROM series
)
SELECT table_name, coalesce(written, '(null)') AS ref, count(*) AS n_rows
FROM named ANTI JOIN known USING (kind, written)
GROUP BY ALL
