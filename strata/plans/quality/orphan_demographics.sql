-- Demographics whose id without 'NAS' is NOT IN the silver customer numbers.
SELECT cid, transformed_cid, bdate, gen
FROM (
    SELECT cid, CASE WHEN starts_with(cid, 'NAS') THEN substr(cid, 4) ELSE cid END AS transformed_cid, bdate, gen
    FROM erp_cust_az12
) d
WHERE transformed_cid NOT IN (SELECT cst_key FROM {{silver_customers}} c)
