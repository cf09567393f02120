with baskets as (
    select distinct orderid, productid
    from src_orderdetail
    where orderid in (select orderid from src_salesorder) and productid in (select productid from src_product)
), alone as (
    select productid, count(*) as n from baskets group by productid
)
select a.productid, b.productid, count(*) as orders_together, any_value(x.n), any_value(y.n),
       count(*)::double * (select count(distinct orderid) from baskets) / (any_value(x.n) * any_value(y.n)) as lift
from baskets a
join baskets b on a.orderid = b.orderid and a.productid < b.productid
join alone x on x.productid = a.productid
join alone y on y.productid = b.productid
group by a.productid, b.productid
