-- Locations whose id without '-' is NOT IN the silver customer numbers.
SELECT cid, cleaned_cid, cntry
FROM (SELECT cid, replace(cid, '-', '') AS cleaned_cid, cntry FROM erp_loc_a101) l
WHERE cleaned_cid NOT IN (SELECT cst_key FROM {{silver_customers}} c)
