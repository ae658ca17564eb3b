-- uses: keyed_bars, duplicate_series_groups
WITH offered AS (
    SELECT *, coalesce(group_id, series_id) AS instrument_id, max(ts) OVER (PARTITION BY series_id) AS newest_ts
    FROM keyed_bars LEFT JOIN duplicate_series_groups USING (series_id)
    WHERE close IS NOT NULL
), spliced AS (
    SELECT instrument_id, ts, series_id, count(*) OVER w AS n_series, min(close) OVER w <> max(close) OVER w AS disputed,
           open, high, low, close, volume
    FROM offered WINDOW w AS (PARTITION BY instrument_id, ts)
    QUALIFY row_number() OVER (w ORDER BY newest_ts DESC, series_id) = 1
)
SELECT * EXCLUDE (previous), round_even((close - previous) * 1e6, 0) / 1e6 + 0.0 AS close_change,
       round_even((close - previous) / previous * 100 * 1e6, 0) / 1e6 + 0.0 AS close_change_pct
FROM (SELECT *, nullif(lag(close) OVER (PARTITION BY instrument_id ORDER BY ts), 0) AS previous FROM spliced)
