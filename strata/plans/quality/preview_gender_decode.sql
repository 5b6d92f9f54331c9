-- Gender labels at three matching levels.
SELECT cst_gndr,
       CASE cst_gndr WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'Unknown' END AS exact_label,
       CASE upper(cst_gndr) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'Unknown' END AS upper_label,
       CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'Unknown' END AS trimmed_label
FROM crm_cust_info
