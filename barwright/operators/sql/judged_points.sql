-- uses: label_date_parse, ohlc_text_extract
SELECT *,
       CASE WHEN NOT drawn THEN 'not_drawn' WHEN ts IS NULL THEN 'bad_date' WHEN close IS NULL THEN 'incomplete_ohlc' END AS reason
FROM (SELECT DISTINCT * FROM captures)
JOIN label_date_parse USING (capture_id, point_idx)
JOIN ohlc_text_extract USING (capture_id, point_idx)
