select distinct *, cast(date_trunc('month', sale_date) as date) as sale_month
from sales_data
where sale_date >= date '2023-03-01' and sale_date < date '2024-04-01'
