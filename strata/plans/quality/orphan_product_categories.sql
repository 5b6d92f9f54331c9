-- Silver product versions whose category id has no lookup row.
SELECT prd_id, cat_id, prd_key
FROM silver_products p
WHERE NOT EXISTS (SELECT 1 FROM {{silver_categories}} c WHERE c.id = p.cat_id)
