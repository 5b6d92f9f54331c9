-- Sales lines whose customer id is NULL or matches no silver customer.
SELECT s.*
FROM crm_sales_details s
WHERE NOT EXISTS (SELECT 1 FROM {{silver_customers}} c WHERE c.cst_id = s.sls_cust_id)
