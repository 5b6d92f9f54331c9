-- Distinct values of the three category text columns.
SELECT 'cat' AS column_name, cat AS value FROM erp_px_cat_g1v2
UNION
SELECT 'subcat', subcat FROM erp_px_cat_g1v2
UNION
SELECT 'maintenance', maintenance FROM erp_px_cat_g1v2
