-- Ship dates not eight characters long or outside 19000101..20500101.
SELECT nullif(sls_ship_dt, 0) AS sls_ship_dt
FROM crm_sales_details
WHERE length(CAST(sls_ship_dt AS VARCHAR)) != 8 OR sls_ship_dt < 19000101 OR sls_ship_dt > 20500101
