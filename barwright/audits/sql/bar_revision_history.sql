-- uses: usable_feed_rows
WITH compared AS (
    SELECT *, [open, high, low, close, volume] IS DISTINCT FROM lag([open, high, low, close, volume])
                  OVER (PARTITION BY symbol, exchange, interval_code, ts ORDER BY seq) AS is_new
    FROM usable_feed_rows JOIN (SELECT DISTINCT seq, landed_at FROM feed) USING (seq)
), numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY symbol, exchange, interval_code, ts ORDER BY seq) AS version_no
    FROM compared
), versions AS (
    SELECT symbol, exchange, interval_code, ts, version_no, open, high, low, close, volume,
           count(*) AS n_deliveries, arg_min(landed_at, seq) AS valid_from
    FROM numbered
    GROUP BY ALL
)
SELECT *, lead(valid_from) OVER (PARTITION BY symbol, exchange, interval_code, ts ORDER BY version_no) AS valid_to
FROM versions
