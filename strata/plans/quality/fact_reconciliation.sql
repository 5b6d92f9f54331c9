-- Each sales line becomes one fact row for every pair of dimension rows it meets.
WITH met AS (
    SELECT p.rows AS products, c.rows AS customers
    FROM crm_sales_details
    LEFT JOIN {{dimension_rows}} p ON p.dimension = 'products' AND p.natural_key = sls_prd_key
    LEFT JOIN {{dimension_rows}} c ON c.dimension = 'customers' AND c.natural_key = CAST(sls_cust_id AS VARCHAR)
),
counted AS (SELECT *, coalesce(products, 1) * coalesce(customers, 1) AS n FROM met)
SELECT count(*) AS sales_rows,
       sum(n) AS fact_rows,
       coalesce(sum(n) FILTER (WHERE products IS NULL), 0) AS no_product,
       coalesce(sum(n) FILTER (WHERE customers IS NULL), 0) AS no_customer,
       sum(n) - count(*) AS extra_rows
FROM counted
