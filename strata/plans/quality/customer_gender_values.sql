-- Distinct raw gender codes.
SELECT DISTINCT cst_gndr FROM crm_cust_info
