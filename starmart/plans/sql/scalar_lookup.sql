select orderid, orderdate,
       case when orderdate = date_trunc('day', orderdate) then cast(strftime(orderdate, '%Y%m%d') as bigint) end as dateid
from src_salesorder
