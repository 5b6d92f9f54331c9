-- Marital status labels after trimming and upper-casing.
SELECT cst_marital_status,
       CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'Unknown' END
           AS standardized_marital_status
FROM crm_cust_info
