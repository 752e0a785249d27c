SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC) AS rn FROM payments
) WHERE rn = 1
