-- uses: keyed_bars
SELECT bar_id, series_id, ts,
       row_number() OVER (PARTITION BY series_id ORDER BY ts) AS ordinal,
       row_number() OVER (PARTITION BY series_id ORDER BY ts DESC) AS recency
FROM keyed_bars
