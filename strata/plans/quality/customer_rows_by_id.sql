-- Every raw record of customer 100007.
SELECT * FROM crm_cust_info WHERE cst_id = 100007
