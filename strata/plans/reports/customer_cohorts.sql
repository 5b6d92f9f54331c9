WITH lines AS (
    SELECT sls_cust_id AS c, date_trunc('month', sls_order_dt) AS m, sls_sales AS amount FROM silver_sales
    WHERE sls_order_dt IS NOT NULL AND sls_cust_id IN (SELECT cst_id FROM crm_cust_info WHERE cst_id IS NOT NULL)
), firsts AS (SELECT c, min(m) AS f FROM lines GROUP BY c)
SELECT CAST(f AS DATE) AS cohort_month, date_diff('month', f, m) AS months_since,
       (SELECT count(*) FROM firsts x WHERE x.f = firsts.f) AS cohort_size, count(DISTINCT c) AS customers, coalesce(sum(amount), 0) AS sales_amount
FROM lines JOIN firsts USING (c)
GROUP BY f, m
