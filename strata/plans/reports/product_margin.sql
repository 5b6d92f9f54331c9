SELECT sls_prd_key, count(*) AS lines, coalesce(sum(sls_sales), 0) AS sales_amount,
       count(*) FILTER (costed) AS costed_lines,
       coalesce(sum(sls_quantity * unit_cost) FILTER (costed), 0) AS cost,
       coalesce(sum(sls_sales - sls_quantity * unit_cost) FILTER (costed), 0) AS margin
FROM (
    SELECT *, version IS NOT NULL AND sls_sales IS NOT NULL AND sls_quantity IS NOT NULL AS costed, coalesce(version.cost, 0) AS unit_cost
    FROM (
        SELECT l.*, (SELECT max(struct_pack(start := prd_start_dt, id := prd_id, cost := prd_cost))
                     FROM crm_prd_info WHERE substr(prd_key, 7) = l.sls_prd_key AND prd_start_dt <= l.sls_order_dt) AS version
        FROM silver_sales l
    )
)
GROUP BY sls_prd_key
