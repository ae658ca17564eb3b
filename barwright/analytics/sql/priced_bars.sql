-- uses: keyed_bars
SELECT series_id, ts, close, ln(close / lag(close) OVER w) AS log_return, row_number() OVER w AS ordinal
FROM keyed_bars
WHERE close > 0
WINDOW w AS (PARTITION BY series_id ORDER BY ts)
