SELECT ROW_NUMBER() OVER (ORDER BY orderid, productid, qty, discount, unitprice) AS line_key,
       orderid, productid, unitprice, qty, discount
FROM src_orderdetail
