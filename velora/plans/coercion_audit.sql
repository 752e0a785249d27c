-- Per column of the CSV feed: null cells, missing-value tokens and cells failing the parse rule.
SELECT 'transaction_id' AS column_name, CAST(count(*) FILTER (WHERE transaction_id IS NULL) AS BIGINT) AS null_cells,
       CAST(count(*) FILTER (WHERE transaction_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS BIGINT) AS token_cells,
       CAST(0 AS BIGINT) AS bad_cells FROM payments_csv
UNION ALL
SELECT 'event_time' AS column_name, CAST(count(*) FILTER (WHERE event_time IS NULL) AS BIGINT) AS null_cells,
       CAST(count(*) FILTER (WHERE event_time IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS BIGINT) AS token_cells,
       CAST(count(*) FILTER (WHERE event_time IS NOT NULL AND event_time NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') AND NOT ((CASE
         WHEN regexp_matches(event_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$')
           OR regexp_matches(event_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,9}$')
           OR regexp_matches(event_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
           THEN TRY_CAST(replace(event_time, 'T', ' ') AS TIMESTAMP)
         WHEN regexp_matches(event_time, '^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}$')
           THEN try_strptime(event_time, '%m/%d/%Y %H:%M')
       END) IS NOT NULL)) AS BIGINT) AS bad_cells FROM payments_csv
UNION ALL
SELECT 'user_id' AS column_name, CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS null_cells,
       CAST(count(*) FILTER (WHERE user_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS BIGINT) AS token_cells,
       CAST(count(*) FILTER (WHERE user_id IS NOT NULL AND user_id NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') AND NOT (regexp_matches(regexp_replace(user_id, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.0*)?$'))) AS BIGINT) AS bad_cells FROM payments_csv
UNION ALL
SELECT 'device_id' AS column_name, CAST(count(*) FILTER (WHERE device_id IS NULL) AS BIGINT) AS null_cells,
       CAST(count(*) FILTER (WHERE device_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS BIGINT) AS token_cells,
       CAST(0 AS BIGINT) AS bad_cells FROM payments_csv
UNION ALL
SELECT 'amount' AS column_name, CAST(count(*) FILTER (WHERE amount IS NULL) AS BIGINT) AS null_cells,
       CAST(count(*) FILTER (WHERE amount IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS BIGINT) AS token_cells,
       CAST(count(*) FILTER (WHERE amount IS NOT NULL AND amount NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') AND NOT (regexp_matches(regexp_replace(amount, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'))) AS BIGINT) AS bad_cells FROM payments_csv
UNION ALL
SELECT 'merchant_category' AS column_name, CAST(count(*) FILTER (WHERE merchant_category IS NULL) AS BIGINT) AS null_cells,
       CAST(count(*) FILTER (WHERE merchant_category IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS BIGINT) AS token_cells,
       CAST(0 AS BIGINT) AS bad_cells FROM payments_csv
UNION ALL
SELECT 'channel' AS column_name, CAST(count(*) FILTER (WHERE channel IS NULL) AS BIGINT) AS null_cells,
       CAST(count(*) FILTER (WHERE channel IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS BIGINT) AS token_cells,
       CAST(0 AS BIGINT) AS bad_cells FROM payments_csv
UNION ALL
SELECT 'payment_method' AS column_name, CAST(count(*) FILTER (WHERE payment_method IS NULL) AS BIGINT) AS null_cells,
       CAST(count(*) FILTER (WHERE payment_method IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS BIGINT) AS token_cells,
       CAST(0 AS BIGINT) AS bad_cells FROM payments_csv
UNION ALL
SELECT 'country' AS column_name, CAST(count(*) FILTER (WHERE country IS NULL) AS BIGINT) AS null_cells,
       CAST(count(*) FILTER (WHERE country IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS BIGINT) AS token_cells,
       CAST(0 AS BIGINT) AS bad_cells FROM payments_csv
UNION ALL
SELECT 'typing_sped' AS column_name, CAST(count(*) FILTER (WHERE typing_sped IS NULL) AS BIGINT) AS null_cells,
       CAST(count(*) FILTER (WHERE typing_sped IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS BIGINT) AS token_cells,
       CAST(count(*) FILTER (WHERE typing_sped IS NOT NULL AND typing_sped NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') AND NOT (regexp_matches(regexp_replace(typing_sped, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'))) AS BIGINT) AS bad_cells FROM payments_csv
UNION ALL
SELECT 'nav_speed' AS column_name, CAST(count(*) FILTER (WHERE nav_speed IS NULL) AS BIGINT) AS null_cells,
       CAST(count(*) FILTER (WHERE nav_speed IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS BIGINT) AS token_cells,
       CAST(count(*) FILTER (WHERE nav_speed IS NOT NULL AND nav_speed NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') AND NOT (regexp_matches(regexp_replace(nav_speed, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'))) AS BIGINT) AS bad_cells FROM payments_csv
UNION ALL
SELECT 'geo_distance_km' AS column_name, CAST(count(*) FILTER (WHERE geo_distance_km IS NULL) AS BIGINT) AS null_cells,
       CAST(count(*) FILTER (WHERE geo_distance_km IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS BIGINT) AS token_cells,
       CAST(count(*) FILTER (WHERE geo_distance_km IS NOT NULL AND geo_distance_km NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') AND NOT (regexp_matches(regexp_replace(geo_distance_km, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'))) AS BIGINT) AS bad_cells FROM payments_csv
UNION ALL
SELECT 'is_fraud' AS column_name, CAST(count(*) FILTER (WHERE is_fraud IS NULL) AS BIGINT) AS null_cells,
       CAST(count(*) FILTER (WHERE is_fraud IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS BIGINT) AS token_cells,
       CAST(0 AS BIGINT) AS bad_cells FROM payments_csv
UNION ALL
SELECT 'velocity_1h' AS column_name, CAST(count(*) FILTER (WHERE velocity_1h IS NULL) AS BIGINT) AS null_cells,
       CAST(count(*) FILTER (WHERE velocity_1h IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS BIGINT) AS token_cells,
       CAST(count(*) FILTER (WHERE velocity_1h IS NOT NULL AND velocity_1h NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') AND NOT (regexp_matches(regexp_replace(velocity_1h, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'))) AS BIGINT) AS bad_cells FROM payments_csv
UNION ALL
SELECT 'velocity_24h' AS column_name, CAST(count(*) FILTER (WHERE velocity_24h IS NULL) AS BIGINT) AS null_cells,
       CAST(count(*) FILTER (WHERE velocity_24h IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS BIGINT) AS token_cells,
       CAST(count(*) FILTER (WHERE velocity_24h IS NOT NULL AND velocity_24h NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') AND NOT (regexp_matches(regexp_replace(velocity_24h, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'))) AS BIGINT) AS bad_cells FROM payments_csv
UNION ALL
SELECT 'unique_devices_30d' AS column_name, CAST(count(*) FILTER (WHERE unique_devices_30d IS NULL) AS BIGINT) AS null_cells,
       CAST(count(*) FILTER (WHERE unique_devices_30d IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS BIGINT) AS token_cells,
       CAST(count(*) FILTER (WHERE unique_devices_30d IS NOT NULL AND unique_devices_30d NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') AND NOT (regexp_matches(regexp_replace(unique_devices_30d, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'))) AS BIGINT) AS bad_cells FROM payments_csv
UNION ALL
SELECT 'amount_over_user_avg' AS column_name, CAST(count(*) FILTER (WHERE amount_over_user_avg IS NULL) AS BIGINT) AS null_cells,
       CAST(count(*) FILTER (WHERE amount_over_user_avg IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS BIGINT) AS token_cells,
       CAST(count(*) FILTER (WHERE amount_over_user_avg IS NOT NULL AND amount_over_user_avg NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') AND NOT (regexp_matches(regexp_replace(amount_over_user_avg, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'))) AS BIGINT) AS bad_cells FROM payments_csv
UNION ALL
SELECT 'memo' AS column_name, CAST(count(*) FILTER (WHERE memo IS NULL) AS BIGINT) AS null_cells,
       CAST(count(*) FILTER (WHERE memo IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS BIGINT) AS token_cells,
       CAST(0 AS BIGINT) AS bad_cells FROM payments_csv
