WITH bare AS (
    SELECT DISTINCT capture_id, point_idx,
           [regexp_replace(t, '[+%(),\t-\r\x{85}\pZ]', '', 'g') FOR t IN [move_label, pct_label]] AS texts
    FROM captures
), parsed AS (
    SELECT *,
           [CASE WHEN regexp_full_match(t, '-?(\d+\.?\d*|\.\d+)([eE]-?\d+)?') AND isfinite(try_cast(t AS DOUBLE))
                 THEN try_cast(t AS DOUBLE) END FOR t IN texts] AS numbers
    FROM bare
)
SELECT capture_id, point_idx, numbers[1] AS move, numbers[2] AS move_pct FROM parsed
