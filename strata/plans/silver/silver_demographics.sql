-- ERP demographics: one leading 'NAS' removed, future birth dates nulled,
-- gender spellings standardised.
SELECT CASE WHEN starts_with(cid, 'NAS') THEN substr(cid, 4) ELSE cid END AS cid,
       CASE WHEN bdate <= current_date THEN bdate END AS bdate,
       CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
            WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male'
            ELSE 'N/A' END AS gen,
       CAST(NULL AS TIMESTAMP) AS dwh_create_date
FROM erp_cust_az12
