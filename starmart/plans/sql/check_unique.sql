SELECT t AS table_name, k AS key_value, COUNT(*) AS copies FROM (
    SELECT 'src_salesorder' AS t, orderid AS k FROM src_salesorder
    UNION ALL SELECT 'src_product', productid FROM src_product
    UNION ALL SELECT 'src_customer', customerid FROM src_customer
    UNION ALL SELECT 'src_employee', employeeid FROM src_employee
    UNION ALL SELECT 'src_category', categoryid FROM src_category
    UNION ALL SELECT 'src_shipper', shipperid FROM src_shipper
    UNION ALL SELECT 'src_supplier', supplierid FROM src_supplier)
WHERE k IS NOT NULL
GROUP BY t, k
HAVING COUNT(*) > 1
