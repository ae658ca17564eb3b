-- uses: priced_bars
SELECT series_id, ts, close,
       CASE WHEN ordinal >= 20 THEN avg(close) OVER (w ROWS 19 PRECEDING) END AS sma_20,
       CASE WHEN ordinal >= 50 THEN avg(close) OVER (w ROWS 49 PRECEDING) END AS sma_50,
       CASE WHEN ordinal >= 21 THEN stddev_samp(log_return) OVER (w ROWS 19 PRECEDING) END AS volatility_20
FROM priced_bars
WINDOW w AS (PARTITION BY series_id ORDER BY ts)
