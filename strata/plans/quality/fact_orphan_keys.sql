-- Sales lines whose product or customer found no dimension row.
WITH keys AS (SELECT * FROM {{dimension_rows}} d),
marked AS (
    SELECT *,
           coalesce(sls_prd_key NOT IN (SELECT natural_key FROM keys WHERE dimension = 'products'), true) AS missing_product,
           coalesce(CAST(sls_cust_id AS VARCHAR) NOT IN (
               SELECT natural_key FROM keys WHERE dimension = 'customers' AND natural_key IS NOT NULL), true) AS missing_customer
    FROM silver_sales s
)
SELECT sls_ord_num AS order_number, sls_prd_key, sls_cust_id, sls_order_dt AS order_date, missing_product, missing_customer
FROM marked
WHERE missing_product OR missing_customer
