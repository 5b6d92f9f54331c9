-- Rows returned by each inspection of the bronze check script.
SELECT 'customer_key_violations' AS check_name, count(*) AS rows FROM {{customer_key_violations}} q
UNION ALL
SELECT 'customer_name_whitespace' AS check_name, count(*) AS rows FROM {{customer_name_whitespace}} q
UNION ALL
SELECT 'customer_gender_values' AS check_name, count(*) AS rows FROM {{customer_gender_values}} q
UNION ALL
SELECT 'preview_gender_decode' AS check_name, count(*) AS rows FROM {{preview_gender_decode}} q
UNION ALL
SELECT 'preview_marital_decode' AS check_name, count(*) AS rows FROM {{preview_marital_decode}} q
UNION ALL
SELECT 'sales_measure_anomalies' AS check_name, count(*) AS rows FROM {{sales_measure_anomalies}} q
UNION ALL
SELECT 'sales_repair_preview' AS check_name, count(*) AS rows FROM {{sales_measure_anomalies}} q
UNION ALL
SELECT 'order_number_whitespace' AS check_name, count(*) AS rows FROM {{order_number_whitespace}} q
UNION ALL
SELECT 'orphan_sales_products' AS check_name, count(*) AS rows FROM {{orphan_sales_products}} q
UNION ALL
SELECT 'nonpositive_order_dates' AS check_name, count(*) AS rows FROM {{nonpositive_order_dates}} q
UNION ALL
SELECT 'bad_length_order_dates' AS check_name, count(*) AS rows FROM {{bad_length_order_dates}} q
UNION ALL
SELECT 'ship_date_bounds' AS check_name, count(*) AS rows FROM {{ship_date_bounds}} q
UNION ALL
SELECT 'sales_date_order' AS check_name, count(*) AS rows FROM {{sales_date_order}} q
UNION ALL
SELECT 'orphan_demographics' AS check_name, count(*) AS rows FROM {{orphan_demographics}} q
UNION ALL
SELECT 'birthdate_out_of_range' AS check_name, count(*) AS rows FROM {{birthdate_out_of_range}} q
UNION ALL
SELECT 'gender_mapping_audit' AS check_name, count(*) AS rows FROM {{gender_mapping_audit}} q
UNION ALL
SELECT 'orphan_locations' AS check_name, count(*) AS rows FROM {{orphan_locations}} q
UNION ALL
SELECT 'country_mapping_audit' AS check_name, count(*) AS rows FROM {{country_mapping_audit}} q
UNION ALL
SELECT 'category_whitespace' AS check_name, count(*) AS rows FROM {{category_whitespace}} q
UNION ALL
SELECT 'category_values' AS check_name, count(*) AS rows FROM {{category_values}} q
