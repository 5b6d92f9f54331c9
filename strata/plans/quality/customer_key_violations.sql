-- Customer ids that occur more than once, plus the NULL id group.
SELECT cst_id, count(*) AS row_count
FROM crm_cust_info
GROUP BY cst_id
HAVING count(*) > 1 OR cst_id IS NULL
