-- uses: build_features
SELECT transaction_id, received_at, user_id, event_time, device_id, unique_devices_30d FROM build_features
