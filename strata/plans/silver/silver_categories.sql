-- The category lookup copied unchanged.
SELECT id, cat, subcat, maintenance, CAST(NULL AS TIMESTAMP) AS dwh_create_date
FROM erp_px_cat_g1v2
