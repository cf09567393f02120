SELECT CAST(month(sale_date) AS INTEGER) AS month_sale, CAST(SUM(sale_amount) AS DECIMAL(38, 2)) AS total_amount
FROM sales_data GROUP BY month(sale_date) ORDER BY month_sale NULLS LAST
