-- uses: transaction_velocity
SELECT * FROM transaction_velocity WHERE velocity_1h > 5
