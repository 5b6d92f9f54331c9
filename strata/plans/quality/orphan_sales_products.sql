-- Sales lines whose product key is NOT IN the product numbers.
SELECT * FROM crm_sales_details WHERE sls_prd_key NOT IN (SELECT substr(prd_key, 7) FROM crm_prd_info)
