-- Rebuilt history of product key CL-HN-HN-P00000001-44.
SELECT prd_id, prd_start_dt, prd_end_dt, prd_cost, prd_line
FROM product_history h
WHERE source_key = 'CL-HN-HN-P00000001-44'
ORDER BY prd_start_dt ASC NULLS LAST, prd_id
