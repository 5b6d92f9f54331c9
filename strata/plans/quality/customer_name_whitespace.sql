-- Records whose first name carries outer spaces.
SELECT * FROM crm_cust_info WHERE cst_firstname != trim(cst_firstname, ' ')
