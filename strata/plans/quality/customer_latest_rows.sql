-- The newest raw record of every non-NULL id, uncleaned (ties: largest
-- remaining column values).
SELECT * FROM (
    SELECT *,
           row_number() OVER (
               PARTITION BY cst_id
               ORDER BY cst_create_date DESC NULLS FIRST, cst_key DESC NULLS LAST, cst_firstname DESC NULLS LAST,
                        cst_lastname DESC NULLS LAST, cst_marital_status DESC NULLS LAST, cst_gndr DESC NULLS LAST
           ) AS flag_last
    FROM crm_cust_info
    WHERE cst_id IS NOT NULL
) ranked
WHERE flag_last = 1
