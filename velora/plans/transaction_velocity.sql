-- uses: build_features
SELECT transaction_id, received_at, user_id, event_time, velocity_1h, velocity_24h FROM build_features
