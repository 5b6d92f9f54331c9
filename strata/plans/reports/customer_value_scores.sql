WITH b AS (
    SELECT sls_cust_id AS customer_id, max(sls_order_dt) AS last_order_date, count(DISTINCT sls_ord_num) AS orders, coalesce(sum(sls_sales), 0) AS sales_amount
    FROM silver_sales WHERE sls_order_dt IS NOT NULL AND sls_cust_id IN (SELECT cst_id FROM crm_cust_info WHERE cst_id IS NOT NULL)
    GROUP BY ALL
)
SELECT *, 1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // count(*) OVER () AS recency,
       1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS frequency,
       1 + 5 * (rank() OVER (ORDER BY sales_amount) - 1) // count(*) OVER () AS monetary
FROM b
