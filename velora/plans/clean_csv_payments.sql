-- The CSV feed parsed as text: missing-value tokens, lenient numbers and four time layouts.
WITH t AS (
SELECT CASE WHEN transaction_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE transaction_id END AS transaction_id,
       CASE WHEN event_time IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE event_time END AS event_time,
       CASE WHEN user_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE user_id END AS user_id,
       CASE WHEN device_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE device_id END AS device_id,
       CASE WHEN amount IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE amount END AS amount,
       CASE WHEN merchant_category IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE merchant_category END AS merchant_category,
       CASE WHEN channel IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE channel END AS channel,
       CASE WHEN payment_method IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE payment_method END AS payment_method,
       CASE WHEN country IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE country END AS country,
       CASE WHEN typing_sped IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE typing_sped END AS typing_sped,
       CASE WHEN nav_speed IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE nav_speed END AS nav_speed,
       CASE WHEN geo_distance_km IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE geo_distance_km END AS geo_distance_km,
       CASE WHEN is_fraud IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE is_fraud END AS is_fraud,
       CASE WHEN velocity_1h IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE velocity_1h END AS velocity_1h,
       CASE WHEN velocity_24h IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE velocity_24h END AS velocity_24h,
       CASE WHEN unique_devices_30d IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE unique_devices_30d END AS unique_devices_30d,
       CASE WHEN amount_over_user_avg IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE amount_over_user_avg END AS amount_over_user_avg,
       CASE WHEN memo IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE memo END AS memo
FROM payments_csv
)
SELECT transaction_id,
       COALESCE(CASE
         WHEN regexp_matches(event_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$')
           OR regexp_matches(event_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,9}$')
           OR regexp_matches(event_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
           THEN TRY_CAST(replace(event_time, 'T', ' ') AS TIMESTAMP)
         WHEN regexp_matches(event_time, '^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}$')
           THEN try_strptime(event_time, '%m/%d/%Y %H:%M')
       END, TIMESTAMP '2026-07-01 00:00:00') AS event_time,
       CASE WHEN regexp_matches(regexp_replace(user_id, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.0*)?$')
            THEN TRY_CAST(regexp_replace(regexp_replace(user_id, '^\s+|\s+$', '', 'g'), '\.0*$', '') AS BIGINT) END AS user_id,
       device_id,
       COALESCE(CASE WHEN regexp_matches(regexp_replace(amount, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(amount, '^\s+|\s+$', '', 'g') AS DOUBLE) END, 0.0) AS amount,
       merchant_category, channel, payment_method, country,
       0.0 AS typing_speed,
       COALESCE(CASE WHEN regexp_matches(regexp_replace(nav_speed, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(nav_speed, '^\s+|\s+$', '', 'g') AS DOUBLE) END, 0.0) AS nav_speed,
       COALESCE(CASE WHEN regexp_matches(regexp_replace(geo_distance_km, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(geo_distance_km, '^\s+|\s+$', '', 'g') AS DOUBLE) END, 0.0) AS geo_distance_km,
       CAST(CASE WHEN regexp_matches(regexp_replace(is_fraud, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.0*)?$')
                 THEN TRY_CAST(regexp_replace(regexp_replace(is_fraud, '^\s+|\s+$', '', 'g'), '\.0*$', '') AS BIGINT) END AS INTEGER) AS is_fraud,
       typing_sped, velocity_1h, velocity_24h, unique_devices_30d, amount_over_user_avg, memo
FROM t
