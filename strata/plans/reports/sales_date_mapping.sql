SELECT raw_date, valid_date, coalesce(raw_date BETWEEN 10000000 AND 99999999 AND valid_date IS NULL, false) AS impossible, count(*) AS uses
FROM (
    SELECT d AS raw_date, CASE WHEN d BETWEEN 10000000 AND 99999999 THEN CAST(try_strptime(CAST(CAST(d AS BIGINT) AS VARCHAR), '%Y%m%d') AS DATE) END AS valid_date
    FROM (SELECT unnest([sls_order_dt, sls_ship_dt, sls_due_dt]) AS d FROM crm_sales_details)
)
GROUP BY ALL
