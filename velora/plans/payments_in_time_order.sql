-- uses: clean_payments
SELECT * FROM clean_payments ORDER BY event_time, transaction_id, received_at
