-- uses: profile_input
SELECT column_name, missing FROM (
  SELECT 'transaction_id' AS column_name, count(*) FILTER (WHERE transaction_id IS NULL) AS missing FROM profile_input
  UNION ALL SELECT 'event_time', count(*) FILTER (WHERE event_time IS NULL) FROM profile_input
  UNION ALL SELECT 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM profile_input
  UNION ALL SELECT 'device_id', count(*) FILTER (WHERE device_id IS NULL) FROM profile_input
  UNION ALL SELECT 'amount', count(*) FILTER (WHERE amount IS NULL OR isnan(amount)) FROM profile_input
  UNION ALL SELECT 'merchant_category', count(*) FILTER (WHERE merchant_category IS NULL) FROM profile_input
  UNION ALL SELECT 'channel', count(*) FILTER (WHERE channel IS NULL) FROM profile_input
  UNION ALL SELECT 'payment_method', count(*) FILTER (WHERE payment_method IS NULL) FROM profile_input
  UNION ALL SELECT 'country', count(*) FILTER (WHERE country IS NULL) FROM profile_input
  UNION ALL SELECT 'typing_speed', count(*) FILTER (WHERE typing_speed IS NULL OR isnan(typing_speed)) FROM profile_input
  UNION ALL SELECT 'nav_speed', count(*) FILTER (WHERE nav_speed IS NULL OR isnan(nav_speed)) FROM profile_input
  UNION ALL SELECT 'geo_distance_km', count(*) FILTER (WHERE geo_distance_km IS NULL OR isnan(geo_distance_km)) FROM profile_input
  UNION ALL SELECT 'is_fraud', count(*) FILTER (WHERE is_fraud IS NULL) FROM profile_input
  UNION ALL SELECT 'fraud_type', count(*) FILTER (WHERE fraud_type IS NULL) FROM profile_input
  UNION ALL SELECT 'received_at', count(*) FILTER (WHERE received_at IS NULL) FROM profile_input
) WHERE missing > 0
