SELECT 'src_orderdetail' AS table_name, c AS column_name, n AS null_count FROM (
    SELECT 'orderid' AS c, COUNT(*) - COUNT(orderid) AS n FROM src_orderdetail
    UNION ALL SELECT 'productid', COUNT(*) - COUNT(productid) FROM src_orderdetail
    UNION ALL SELECT 'unitprice', COUNT(*) - COUNT(unitprice) FROM src_orderdetail
    UNION ALL SELECT 'qty', COUNT(*) - COUNT(qty) FROM src_orderdetail
    UNION ALL SELECT 'discount', COUNT(*) - COUNT(discount) FROM src_orderdetail)
UNION ALL SELECT 'src_salesorder', 'orderid', COUNT(*) - COUNT(orderid) FROM src_salesorder
UNION ALL SELECT 'src_product', 'productid', COUNT(*) - COUNT(productid) FROM src_product
UNION ALL SELECT 'src_product', 'productname', COUNT(*) - COUNT(productname) FROM src_product
UNION ALL SELECT 'src_product', 'discontinued', COUNT(*) - COUNT(discontinued) FROM src_product
UNION ALL SELECT 'src_customer', 'customerid', COUNT(*) - COUNT(customerid) FROM src_customer
UNION ALL SELECT 'src_customer', 'companyname', COUNT(*) - COUNT(companyname) FROM src_customer
UNION ALL SELECT 'src_employee', 'employeeid', COUNT(*) - COUNT(employeeid) FROM src_employee
UNION ALL SELECT 'src_employee', 'lastname', COUNT(*) - COUNT(lastname) FROM src_employee
UNION ALL SELECT 'src_employee', 'firstname', COUNT(*) - COUNT(firstname) FROM src_employee
UNION ALL SELECT 'src_category', 'categoryid', COUNT(*) - COUNT(categoryid) FROM src_category
UNION ALL SELECT 'src_category', 'categoryname', COUNT(*) - COUNT(categoryname) FROM src_category
UNION ALL SELECT 'src_shipper', 'shipperid', COUNT(*) - COUNT(shipperid) FROM src_shipper
UNION ALL SELECT 'src_shipper', 'companyname', COUNT(*) - COUNT(companyname) FROM src_shipper
UNION ALL SELECT 'src_supplier', 'supplierid', COUNT(*) - COUNT(supplierid) FROM src_supplier
UNION ALL SELECT 'src_supplier', 'companyname', COUNT(*) - COUNT(companyname) FROM src_supplier
