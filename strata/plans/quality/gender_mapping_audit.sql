-- Each raw ERP gender spelling with the audit's label.
SELECT gen,
       CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
            WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male'
            ELSE 'Unknown' END AS standardized_gen
FROM (SELECT DISTINCT gen FROM erp_cust_az12) g
