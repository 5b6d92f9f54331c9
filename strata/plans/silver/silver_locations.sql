-- ERP locations: '-' removed from the id, country standardised
-- (case-sensitive codes after trimming).
SELECT replace(cid, '-', '') AS cid,
       CASE WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'N/A'
            WHEN trim(cntry, ' ') = 'DE' THEN 'Germany'
            WHEN trim(cntry, ' ') IN ('US', 'USA') THEN 'United States'
            ELSE trim(cntry, ' ') END AS cntry,
       CAST(NULL AS TIMESTAMP) AS dwh_create_date
FROM erp_loc_a101
