-- uses: rebuilt_bars as reported_bars, report_rows
SELECT * FROM report_rows
