-- Distinct category rows with an untrimmed text field.
SELECT DISTINCT cat, subcat, maintenance
FROM erp_px_cat_g1v2
WHERE cat != trim(cat, ' ') OR subcat != trim(subcat, ' ') OR maintenance != trim(maintenance, ' ')
