-- Newest record per non-NULL customer id (NULL date newest; ties broken by
-- the remaining columns, largest first), names trimmed, codes decoded.
SELECT cst_id,
       cst_key,
       trim(cst_firstname, ' ') AS cst_firstname,
       trim(cst_lastname, ' ') AS cst_lastname,
       CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'N/A' END
           AS cst_marital_status,
       CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'N/A' END AS cst_gndr,
       cst_create_date,
       CAST(NULL AS TIMESTAMP) AS dwh_create_date
FROM (
    SELECT *,
           row_number() OVER (
               PARTITION BY cst_id
               ORDER BY cst_create_date DESC NULLS FIRST,
                        cst_key DESC NULLS LAST, cst_firstname DESC NULLS LAST, cst_lastname DESC NULLS LAST,
                        cst_marital_status DESC NULLS LAST, cst_gndr DESC NULLS LAST
           ) AS rn
    FROM crm_cust_info
    WHERE cst_id IS NOT NULL
) ranked
WHERE rn = 1
