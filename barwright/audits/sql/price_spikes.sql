-- uses: keyed_bars
SELECT series_id, ts, close, median(close) OVER w AS median_close, mad(close) OVER w AS mad
FROM keyed_bars
WHERE close IS NOT NULL
WINDOW w AS (PARTITION BY series_id ORDER BY ts ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
QUALIFY count(*) OVER w = 11 AND mad > 0 AND abs(close - median_close) > 10 * mad
