-- uses: build_features
SELECT transaction_id, received_at, user_id, event_time, tx_count_1d, tx_count_7d FROM build_features
