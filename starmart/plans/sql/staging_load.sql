SELECT 'staging_orders' AS table_name, COUNT(*) AS record_count FROM src_salesorder
UNION ALL SELECT 'staging_order_details', COUNT(*) FROM src_orderdetail
UNION ALL SELECT 'staging_products', COUNT(*) FROM src_product
UNION ALL SELECT 'staging_customers', COUNT(*) FROM src_customer
UNION ALL SELECT 'staging_employees', COUNT(*) FROM src_employee
UNION ALL SELECT 'staging_categories', COUNT(*) FROM src_category
UNION ALL SELECT 'staging_shippers', COUNT(*) FROM src_shipper
UNION ALL SELECT 'staging_suppliers', COUNT(*) FROM src_supplier
