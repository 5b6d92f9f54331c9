-- Dates are compared as text, with '9999-99-99' for a missing one, the newest of all.
WITH v AS (
    SELECT DISTINCT cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname,
           CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'N/A' END AS cst_marital_status,
           CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'N/A' END AS cst_gndr,
           cst_create_date AS valid_from
    FROM crm_cust_info WHERE cst_id IS NOT NULL
)
SELECT v.*,
       (SELECT min(c.cst_create_date) - 1 FROM crm_cust_info c WHERE c.cst_id = v.cst_id AND c.cst_create_date > v.valid_from) AS valid_to,
       coalesce(CAST(valid_from AS VARCHAR), '9999-99-99')
           = (SELECT max(coalesce(CAST(c.cst_create_date AS VARCHAR), '9999-99-99')) FROM crm_cust_info c WHERE c.cst_id = v.cst_id) AS is_current
FROM v
