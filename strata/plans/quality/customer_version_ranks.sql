-- Place of each record within its id, newest first, NULL dates first; ties
-- by the remaining columns ascending, NULLs last.
SELECT *,
       row_number() OVER (
           PARTITION BY cst_id
           ORDER BY cst_create_date DESC NULLS FIRST, cst_key ASC NULLS LAST, cst_firstname ASC NULLS LAST,
                    cst_lastname ASC NULLS LAST, cst_marital_status ASC NULLS LAST, cst_gndr ASC NULLS LAST
       ) AS flag_last
FROM crm_cust_info
