-- Cleaned ERP ids held by more than one row, plus NULL ids, per table.
SELECT 'erp_cust_az12' AS table_name, cid, count(*) AS row_count
FROM {{silver_demographics}} d
GROUP BY cid
HAVING count(*) > 1 OR cid IS NULL
UNION ALL
SELECT 'erp_loc_a101', cid, count(*)
FROM {{silver_locations}} l
GROUP BY cid
HAVING count(*) > 1 OR cid IS NULL
