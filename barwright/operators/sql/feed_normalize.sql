WITH stripped AS (
    SELECT DISTINCT seq, symbol, exchange, interval_code, ts,
           [regexp_replace(t, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')
            FOR t IN [open, high, low, close, volume]] AS texts
    FROM feed
), parsed AS (
    SELECT *,
           [CASE WHEN regexp_full_match(t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(t AS DOUBLE))
                 THEN try_cast(t AS DOUBLE) END FOR t IN texts] AS numbers,
           [t IS NULL OR regexp_full_match(t, '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)')
            FOR t IN texts] AS sound
    FROM stripped
)
SELECT seq, symbol, exchange, interval_code, ts,
       numbers[1] AS open, numbers[2] AS high, numbers[3] AS low, numbers[4] AS close, numbers[5] AS volume,
       list_bool_and(sound) AS readable
FROM parsed
