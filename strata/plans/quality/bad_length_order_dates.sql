-- Order dates whose text is not eight characters (0 shown as NULL).
SELECT nullif(sls_order_dt, 0) AS sls_order_dt
FROM crm_sales_details
WHERE length(CAST(sls_order_dt AS VARCHAR)) != 8
