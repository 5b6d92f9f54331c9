-- Both dimensions are numbered from 1 without gaps; an empty one has no keys.
SELECT dimension, coalesce(sum(rows), 0) AS rows, CASE WHEN sum(rows) > 0 THEN 1 END AS min_key,
       sum(rows) AS max_key, coalesce(sum(rows), 0) AS distinct_keys
FROM (VALUES ('customers'), ('products')) names(dimension)
LEFT JOIN {{dimension_rows}} d USING (dimension)
GROUP BY dimension
