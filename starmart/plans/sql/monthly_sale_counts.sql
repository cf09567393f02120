SELECT CAST(month(sale_date) AS INTEGER) AS month_sale, COUNT(*) AS month_total
FROM sales_data GROUP BY month(sale_date) ORDER BY month_sale NULLS LAST
