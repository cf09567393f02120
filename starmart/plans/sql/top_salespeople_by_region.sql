WITH totals AS (
    SELECT region_id, salesperson_id, CAST(SUM(sale_amount) AS DECIMAL(38, 2)) AS total_amount
    FROM sales_data GROUP BY region_id, salesperson_id
), ranked AS (
    SELECT *, RANK() OVER (PARTITION BY region_id ORDER BY total_amount DESC) AS r FROM totals
)
SELECT salesperson_id, region_id, total_amount FROM ranked WHERE r <= 3
