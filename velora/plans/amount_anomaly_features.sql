-- uses: build_features
SELECT transaction_id, received_at, user_id, event_time, amount, avg_amount_30d, amount_over_user_avg,
       amount_over_user_avg_log1p, is_amount_5x_user_avg
FROM build_features
