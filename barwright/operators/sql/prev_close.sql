-- uses: keyed_bars
SELECT bar_id, series_id, ts, close, lag(close) OVER (PARTITION BY series_id ORDER BY ts) AS prev_close
FROM keyed_bars
