-- The report over `reported_bars`, which the statement that uses this one supplies.
WITH dated AS (
    SELECT *, ts::DATE AS bar_day, CASE WHEN series_id NOT IN (1, 2) THEN ts::DATE END AS rate_day FROM reported_bars
), rates AS (
    SELECT bar_day AS rate_day, close AS rate FROM dated WHERE series_id = 1
)
SELECT series_id AS "ID", name AS "Name", symbol AS "Symbol", exchange AS "Exchange", interval_code AS "Interval",
       ts AS "DateTime", bar_day AS "Date", date_trunc('month', bar_day)::DATE AS "YM1",
       open AS "Open", high AS "High", low AS "Low", close AS "Close",
       close_change AS "CloseChange", close_change_pct AS "CloseChangePct", volume AS "Volume",
       currency AS "Currency", unit AS "Unit", rate AS "1USD_THB",
       open * rate AS "Open_THB", high * rate AS "High_THB", low * rate AS "Low_THB", close * rate AS "Close_THB",
       close_change * rate AS "CloseChange_THB"
FROM series LEFT JOIN dated USING (series_id) LEFT JOIN rates USING (rate_day)
