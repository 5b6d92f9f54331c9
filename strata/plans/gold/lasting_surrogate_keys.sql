-- A member known at the first cutoff is numbered before all others, by what was known then.
WITH c AS (
    SELECT cst_id, CASE WHEN bool_or(coalesce(cst_create_date <= DATE '2021-12-31', false)) THEN 1 ELSE 2 END AS load
    FROM crm_cust_info WHERE cst_id IS NOT NULL GROUP BY cst_id
), p AS (
    SELECT substr(prd_key, 7) AS number, CASE WHEN bool_or(coalesce(prd_start_dt <= DATE '2021-12-31', false)) THEN 1 ELSE 2 END AS load,
           max(prd_start_dt) FILTER (prd_start_dt <= DATE '2021-12-31') AS early, max(coalesce(prd_start_dt, DATE '9999-12-31')) AS latest
    FROM crm_prd_info WHERE prd_key IS NOT NULL GROUP BY number
)
SELECT 'customer' AS dimension, CAST(cst_id AS VARCHAR) AS natural_key, row_number() OVER (ORDER BY load, cst_id) AS surrogate_key, load FROM c
UNION ALL
SELECT 'product', number, row_number() OVER (ORDER BY load, CASE load WHEN 1 THEN early ELSE latest END, number), load FROM p
