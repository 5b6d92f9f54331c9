-- Natural keys on more than one dimension row.
SELECT * FROM {{dimension_rows}} d WHERE rows > 1
