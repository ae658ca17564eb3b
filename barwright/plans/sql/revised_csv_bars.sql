-- uses: offered_csv_bars
SELECT series_id, ts, open, high, low, close, volume FROM offered_csv_bars WHERE NOT conflicts
EXCEPT
SELECT series_id, ts, open, high, low, close, volume FROM bars
