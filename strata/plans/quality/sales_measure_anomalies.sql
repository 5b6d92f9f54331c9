-- Distinct (sales, quantity, price) breaking sales = quantity * price or
-- holding a NULL, zero or negative value.
SELECT DISTINCT sls_sales, sls_quantity, sls_price
FROM crm_sales_details
WHERE CAST(sls_sales AS BIGINT) != CAST(sls_quantity AS BIGINT) * sls_price OR sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0
ORDER BY sls_sales ASC NULLS LAST, sls_quantity ASC NULLS LAST, sls_price ASC NULLS LAST
