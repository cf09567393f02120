SELECT child, key_value, COUNT(*) AS rows FROM (
    SELECT 'src_orderdetail.orderid' AS child, orderid AS key_value FROM src_orderdetail
        WHERE orderid IS NOT NULL AND orderid NOT IN (SELECT orderid FROM src_salesorder WHERE orderid IS NOT NULL)
    UNION ALL SELECT 'src_orderdetail.productid', productid FROM src_orderdetail
        WHERE productid IS NOT NULL AND productid NOT IN (SELECT productid FROM src_product WHERE productid IS NOT NULL)
    UNION ALL SELECT 'src_salesorder.customerid', customerid FROM src_salesorder
        WHERE customerid IS NOT NULL AND customerid NOT IN (SELECT customerid FROM src_customer WHERE customerid IS NOT NULL)
    UNION ALL SELECT 'src_salesorder.employeeid', employeeid FROM src_salesorder
        WHERE employeeid IS NOT NULL AND employeeid NOT IN (SELECT employeeid FROM src_employee WHERE employeeid IS NOT NULL)
    UNION ALL SELECT 'src_salesorder.shipperid', shipperid FROM src_salesorder
        WHERE shipperid IS NOT NULL AND shipperid NOT IN (SELECT shipperid FROM src_shipper WHERE shipperid IS NOT NULL)
    UNION ALL SELECT 'src_product.supplierid', supplierid FROM src_product
        WHERE supplierid IS NOT NULL AND supplierid NOT IN (SELECT supplierid FROM src_supplier WHERE supplierid IS NOT NULL)
    UNION ALL SELECT 'src_product.categoryid', categoryid FROM src_product
        WHERE categoryid IS NOT NULL AND categoryid NOT IN (SELECT categoryid FROM src_category WHERE categoryid IS NOT NULL))
GROUP BY child, key_value
