-- Lines ordered after they shipped or fell due (raw numbers).
SELECT * FROM crm_sales_details WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt
