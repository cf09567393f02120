WITH ids AS (SELECT range AS i FROM range(1, 1001)),
h AS (
    SELECT i,
           ('0x' || substr(md5('42:product_id:' || i), 1, 8))::BIGINT AS hp,
           ('0x' || substr(md5('42:region_id:' || i), 1, 8))::BIGINT AS hr,
           ('0x' || substr(md5('42:salesperson_id:' || i), 1, 8))::BIGINT AS hs,
           ('0x' || substr(md5('42:sale_amount:' || i), 1, 8))::BIGINT AS ha,
           ('0x' || substr(md5('42:day:' || i), 1, 8))::BIGINT AS hd
    FROM ids
)
SELECT i AS sale_id, CAST(1 + hp % 8 AS INTEGER) AS product_id, CAST(1 + hr % 10 AS INTEGER) AS region_id,
       CAST(1 + hs % 6 AS INTEGER) AS salesperson_id, CAST(40 + ha % 1000 AS DECIMAL(18, 2)) AS sale_amount,
       CAST(DATE '2023-01-01' + CAST(hd % 365 AS INTEGER) AS DATE) AS sale_date
FROM h
