WITH baskets AS (SELECT DISTINCT sls_ord_num AS o, sls_prd_key AS p FROM crm_sales_details WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL)
SELECT a.p AS product_a, b.p AS product_b, count(*) AS orders,
       (SELECT count(*) FROM baskets WHERE p = a.p) AS orders_a, (SELECT count(*) FROM baskets WHERE p = b.p) AS orders_b
FROM baskets a JOIN baskets b ON a.o = b.o AND a.p < b.p
GROUP BY a.p, b.p
