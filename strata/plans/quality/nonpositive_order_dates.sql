-- Order dates at most 0 (0 shown as NULL).
SELECT nullif(sls_order_dt, 0) AS sls_order_dt FROM crm_sales_details WHERE sls_order_dt <= 0
