-- Each raw country spelling with the audit's name.
SELECT cntry,
       CASE WHEN upper(trim(cntry, ' ')) IN ('USA', 'US', 'UNITED STATUS') THEN 'United States'
            WHEN trim(cntry, ' ') = 'DE' THEN 'Germany'
            WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'Unknown'
            ELSE cntry END AS standardized_cntry
FROM (SELECT DISTINCT cntry FROM erp_loc_a101) c
