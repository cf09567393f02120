SELECT s.shipperid, s.companyname, COUNT(*) AS orders, COUNT(o.shippeddate) AS shipped,
       COUNT(*) FILTER (WHERE o.shippeddate > o.requireddate) AS late,
       COUNT(*) FILTER (WHERE o.shippeddate IS NULL) AS unshipped,
       AVG(CASE WHEN o.shippeddate > o.requireddate
                THEN date_diff('day', CAST(o.requireddate AS DATE), CAST(o.shippeddate AS DATE)) END) AS avg_delay_days
FROM src_salesorder o JOIN src_shipper s ON o.shipperid = s.shipperid
GROUP BY s.shipperid, s.companyname
ORDER BY late DESC, s.shipperid
