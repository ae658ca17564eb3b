WITH spaced AS (
    SELECT DISTINCT capture_id, point_idx,
           trim(regexp_replace(date_label, '[\t-\r\x{85}\pZ]+', ' ', 'g'), ' ') AS label
    FROM captures
)
SELECT capture_id, point_idx,
       CASE WHEN regexp_full_match(label, '[A-Za-z]{3} \d{1,2} \d{4}') AND label NOT LIKE '% 0000'
            THEN try_strptime(label, '%b %d %Y') END AS ts
FROM spaced
