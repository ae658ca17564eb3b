WITH found AS (
    SELECT DISTINCT capture_id, point_idx,
           regexp_extract(
               tooltip,
               replace('(?s)Open:@.*?High:@.*?Low:@.*?Close:@', '@', '[\t-\r\x{85}\pZ]*([+-]?[0-9][0-9,]*(?:\.[0-9]+)?)'),
               ['open', 'high', 'low', 'close']
           ) AS texts
    FROM captures
), parsed AS (
    SELECT *, [try_cast(replace(t, ',', '') AS DOUBLE) FOR t IN [texts.open, texts.high, texts.low, texts.close]] AS numbers
    FROM found
), complete AS (
    SELECT *, CASE WHEN len([x FOR x IN numbers IF isfinite(x)]) = 4 THEN numbers END AS prices FROM parsed
)
SELECT capture_id, point_idx, prices[1] AS open, prices[2] AS high, prices[3] AS low, prices[4] AS close FROM complete
