-- Birth dates before 1924-02-01 or after 2025-03-02.
SELECT bdate, gen FROM erp_cust_az12 WHERE bdate < DATE '1924-02-01' OR bdate > DATE '2025-03-02'
