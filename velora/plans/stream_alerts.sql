-- uses: alert_rows
SELECT * FROM alert_rows
