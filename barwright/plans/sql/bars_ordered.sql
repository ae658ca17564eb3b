-- uses: bar_ordinal
SELECT series_id, ts, bar_id, date_trunc('month', ts)::DATE AS bar_month, ordinal, recency, close
FROM bar_ordinal JOIN bars USING (bar_id, series_id, ts)
