-- Sales lines whose order number carries outer spaces.
SELECT * FROM crm_sales_details WHERE sls_ord_num != trim(sls_ord_num, ' ')
