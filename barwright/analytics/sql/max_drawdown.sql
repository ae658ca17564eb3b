-- uses: priced_bars
WITH falls AS (
    SELECT *, max(close) OVER (PARTITION BY series_id ORDER BY ts) AS peak, 1 - close / peak AS fall FROM priced_bars
), troughs AS (
    SELECT * FROM falls QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY fall DESC, ts) = 1
)
SELECT series_id, t.fall AS max_drawdown, min(b.ts) FILTER (t.fall > 0 AND b.close = t.peak) AS peak_ts,
       min(t.ts) FILTER (t.fall > 0) AS trough_ts,
       min(b.ts) FILTER (t.fall > 0 AND b.ts > t.ts AND b.close >= t.peak) AS recovered_ts
FROM troughs t JOIN priced_bars b USING (series_id)
GROUP BY series_id, t.fall
