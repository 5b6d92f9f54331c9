-- Sales lines, units and amount per product category and customer country.
SELECT cat AS category, cntry AS country, count(*) AS lines,
       coalesce(sum(quantity), 0) AS quantity, coalesce(sum(amount), 0) AS sales_amount
FROM (SELECT sls_prd_key, sls_cust_id, sls_quantity AS quantity, sls_sales AS amount FROM silver_sales x) s
LEFT JOIN (
    SELECT prd_key, cat FROM silver_products p LEFT JOIN {{silver_categories}} k ON k.id = cat_id WHERE prd_end_dt IS NULL
) products ON prd_key = sls_prd_key
LEFT JOIN (
    SELECT cst_id, cntry
    FROM {{silver_customers}} c
    LEFT JOIN {{silver_demographics}} d ON d.cid = cst_key
    LEFT JOIN {{silver_locations}} l ON l.cid = cst_key
) customers ON cst_id = sls_cust_id
GROUP BY cat, cntry
