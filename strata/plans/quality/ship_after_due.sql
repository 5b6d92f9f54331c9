-- Lines shipped after their due date (raw numbers).
SELECT * FROM crm_sales_details WHERE sls_ship_dt > sls_due_dt
