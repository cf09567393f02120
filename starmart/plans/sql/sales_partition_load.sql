SELECT DISTINCT sale_id, product_id, region_id, salesperson_id, sale_amount, sale_date,
       CAST(date_trunc('month', sale_date) AS DATE) AS sale_month
FROM sales_data
WHERE sale_date >= DATE '2023-01-01' AND sale_date < DATE '2024-01-01'
  AND sale_id IS NOT NULL AND product_id IS NOT NULL AND region_id IS NOT NULL
  AND salesperson_id IS NOT NULL AND sale_amount IS NOT NULL
