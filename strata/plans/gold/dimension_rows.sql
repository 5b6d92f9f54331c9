-- How many dimension rows each natural key has.
SELECT 'customers' AS dimension, CAST(cst_id AS VARCHAR) AS natural_key, count(*) AS rows
FROM {{silver_customers}} c
LEFT JOIN {{silver_demographics}} d ON d.cid = cst_key
LEFT JOIN {{silver_locations}} l ON l.cid = cst_key
GROUP BY cst_id
UNION ALL
SELECT 'products', prd_key, count(*)
FROM silver_products p
LEFT JOIN {{silver_categories}} k ON k.id = cat_id
WHERE prd_end_dt IS NULL
GROUP BY prd_key
