select *, cast(date_trunc('month', sale_date) as date) as sale_month from sales_data
