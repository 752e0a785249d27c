-- uses: build_features
SELECT transaction_id, received_at, event_time, hour, dayofweek, is_weekend FROM build_features
