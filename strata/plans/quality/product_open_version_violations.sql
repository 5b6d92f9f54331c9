-- Original product keys without exactly one open version.
SELECT source_key AS prd_key, count(*) AS versions, count(*) FILTER (WHERE prd_end_dt IS NULL) AS open_versions
FROM product_history h
GROUP BY source_key
HAVING count(*) FILTER (WHERE prd_end_dt IS NULL) != 1
