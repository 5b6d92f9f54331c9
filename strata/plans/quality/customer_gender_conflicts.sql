-- Customers whose known CRM and ERP genders differ.
SELECT ci.cst_id, ci.cst_key, ci.cst_gndr AS crm_gender, ca.gen AS erp_gender
FROM {{silver_customers}} ci
JOIN {{silver_demographics}} ca ON ca.cid = ci.cst_key
WHERE ci.cst_gndr != 'N/A' AND ca.gen != 'N/A' AND ci.cst_gndr != ca.gen
