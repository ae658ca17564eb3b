-- uses: keyed_bars
-- The bars after merging `incoming`, which the statement that uses this one supplies, with fresh changes
-- beside the stored ones.
WITH merged AS (
    SELECT * FROM keyed_bars ANTI JOIN incoming USING (series_id, ts)
    UNION ALL BY NAME
    SELECT b.* REPLACE (i.open AS open, i.high AS high, i.low AS low, i.close AS close, i.volume AS volume)
    FROM keyed_bars b JOIN incoming i USING (series_id, ts)
    UNION ALL BY NAME
    SELECT *, md5(series_id || '|' || ts) AS bar_id, TIMESTAMP '2024-02-01' AS created_at
    FROM incoming ANTI JOIN keyed_bars USING (series_id, ts)
), paired AS (
    SELECT *, nullif(lead(close) OVER w, 0) AS previous, row_number() OVER w AS recency
    FROM merged WINDOW w AS (PARTITION BY series_id ORDER BY ts DESC)
)
SELECT bar_id, series_id, ts, open, high, low, close, volume, close_change, close_change_pct, created_at, recency,
       round_even((close - previous) * 1e6, 0) / 1e6 + 0.0 AS fresh_change,
       round_even((close - previous) / previous * 100 * 1e6, 0) / 1e6 + 0.0 AS fresh_pct
FROM paired
