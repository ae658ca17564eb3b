SELECT bar_id, series_id, ts, ts::DATE AS bar_day, date_trunc('month', ts)::DATE AS bar_month FROM bars
