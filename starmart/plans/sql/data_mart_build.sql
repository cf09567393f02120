SELECT 'factsupplierpurchases' AS table_name, COUNT(DISTINCT p.supplierid) AS record_count
FROM src_orderdetail od JOIN src_product p ON od.productid = p.productid
UNION ALL
SELECT 'factproductsales', COUNT(*)
FROM src_orderdetail od
JOIN src_salesorder o ON od.orderid = o.orderid
JOIN src_product p ON od.productid = p.productid
