-- Every sales line with one definite flag per line-level check.
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity, sls_price,
       coalesce(CAST(sls_sales AS BIGINT) != CAST(sls_quantity AS BIGINT) * sls_price OR sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0, false) AS measure_issue,
       coalesce(sls_order_dt <= 0, false) OR coalesce(length(CAST(sls_order_dt AS VARCHAR)) != 8, false)
           AS order_date_issue,
       coalesce(length(CAST(sls_ship_dt AS VARCHAR)) != 8 OR sls_ship_dt < 19000101 OR sls_ship_dt > 20500101, false)
           AS ship_date_issue,
       coalesce(sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt, false) AS date_order_issue,
       coalesce(sls_ship_dt > sls_due_dt, false) AS ship_after_due,
       coalesce(sls_ord_num != trim(sls_ord_num, ' '), false) AS untrimmed_order_number
FROM crm_sales_details
