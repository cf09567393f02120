SELECT productname, CAST(unitsinstock AS INTEGER) AS unitsinstock, unitprice,
       CAST(unitsinstock * unitprice AS DECIMAL(21, 2)) AS inventoryvalue
FROM src_product
ORDER BY inventoryvalue DESC NULLS FIRST
