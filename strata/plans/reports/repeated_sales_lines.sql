SELECT *, count(*) AS copies FROM crm_sales_details GROUP BY ALL HAVING count(*) > 1
