SELECT 'dimcustomer' AS table_name, 'companyname' AS column_name, 255 AS width, COUNT(*) FILTER (WHERE length(companyname) > 255) AS violations FROM src_customer
UNION ALL SELECT 'dimcustomer' AS table_name, 'contactname' AS column_name, 255 AS width, COUNT(*) FILTER (WHERE length(contactname) > 255) AS violations FROM src_customer
UNION ALL SELECT 'dimcustomer' AS table_name, 'contacttitle' AS column_name, 255 AS width, COUNT(*) FILTER (WHERE length(contacttitle) > 255) AS violations FROM src_customer
UNION ALL SELECT 'dimcustomer' AS table_name, 'address' AS column_name, 255 AS width, COUNT(*) FILTER (WHERE length(address) > 255) AS violations FROM src_customer
UNION ALL SELECT 'dimcustomer' AS table_name, 'city' AS column_name, 255 AS width, COUNT(*) FILTER (WHERE length(city) > 255) AS violations FROM src_customer
UNION ALL SELECT 'dimcustomer' AS table_name, 'region' AS column_name, 255 AS width, COUNT(*) FILTER (WHERE length(region) > 255) AS violations FROM src_customer
UNION ALL SELECT 'dimcustomer' AS table_name, 'postalcode' AS column_name, 10 AS width, COUNT(*) FILTER (WHERE length(postalcode) > 10) AS violations FROM src_customer
UNION ALL SELECT 'dimcustomer' AS table_name, 'country' AS column_name, 255 AS width, COUNT(*) FILTER (WHERE length(country) > 255) AS violations FROM src_customer
UNION ALL SELECT 'dimcustomer' AS table_name, 'phone' AS column_name, 20 AS width, COUNT(*) FILTER (WHERE length(phone) > 20) AS violations FROM src_customer
UNION ALL SELECT 'dimproduct' AS table_name, 'productname' AS column_name, 255 AS width, COUNT(*) FILTER (WHERE length(productname) > 255) AS violations FROM src_product
UNION ALL SELECT 'dimproduct' AS table_name, 'quantityperunit' AS column_name, 255 AS width, COUNT(*) FILTER (WHERE length(quantityperunit) > 255) AS violations FROM src_product
UNION ALL SELECT 'dimemployee' AS table_name, 'lastname' AS column_name, 255 AS width, COUNT(*) FILTER (WHERE length(lastname) > 255) AS violations FROM src_employee
UNION ALL SELECT 'dimemployee' AS table_name, 'firstname' AS column_name, 255 AS width, COUNT(*) FILTER (WHERE length(firstname) > 255) AS violations FROM src_employee
UNION ALL SELECT 'dimemployee' AS table_name, 'title' AS column_name, 255 AS width, COUNT(*) FILTER (WHERE length(title) > 255) AS violations FROM src_employee
UNION ALL SELECT 'dimemployee' AS table_name, 'address' AS column_name, 255 AS width, COUNT(*) FILTER (WHERE length(address) > 255) AS violations FROM src_employee
UNION ALL SELECT 'dimemployee' AS table_name, 'city' AS column_name, 255 AS width, COUNT(*) FILTER (WHERE length(city) > 255) AS violations FROM src_employee
UNION ALL SELECT 'dimemployee' AS table_name, 'region' AS column_name, 255 AS width, COUNT(*) FILTER (WHERE length(region) > 255) AS violations FROM src_employee
UNION ALL SELECT 'dimemployee' AS table_name, 'postalcode' AS column_name, 10 AS width, COUNT(*) FILTER (WHERE length(postalcode) > 10) AS violations FROM src_employee
UNION ALL SELECT 'dimemployee' AS table_name, 'country' AS column_name, 255 AS width, COUNT(*) FILTER (WHERE length(country) > 255) AS violations FROM src_employee
UNION ALL SELECT 'dimemployee' AS table_name, 'homephone' AS column_name, 20 AS width, COUNT(*) FILTER (WHERE length(phone) > 20) AS violations FROM src_employee
UNION ALL SELECT 'dimemployee' AS table_name, 'extension' AS column_name, 10 AS width, COUNT(*) FILTER (WHERE length(extension) > 10) AS violations FROM src_employee
UNION ALL SELECT 'dimcategory' AS table_name, 'categoryname' AS column_name, 255 AS width, COUNT(*) FILTER (WHERE length(categoryname) > 255) AS violations FROM src_category
UNION ALL SELECT 'dimshipper' AS table_name, 'companyname' AS column_name, 255 AS width, COUNT(*) FILTER (WHERE length(companyname) > 255) AS violations FROM src_shipper
UNION ALL SELECT 'dimshipper' AS table_name, 'phone' AS column_name, 20 AS width, COUNT(*) FILTER (WHERE length(phone) > 20) AS violations FROM src_shipper
UNION ALL SELECT 'dimsupplier' AS table_name, 'companyname' AS column_name, 255 AS width, COUNT(*) FILTER (WHERE length(companyname) > 255) AS violations FROM src_supplier
UNION ALL SELECT 'dimsupplier' AS table_name, 'contactname' AS column_name, 255 AS width, COUNT(*) FILTER (WHERE length(contactname) > 255) AS violations FROM src_supplier
UNION ALL SELECT 'dimsupplier' AS table_name, 'contacttitle' AS column_name, 255 AS width, COUNT(*) FILTER (WHERE length(contacttitle) > 255) AS violations FROM src_supplier
UNION ALL SELECT 'dimsupplier' AS table_name, 'address' AS column_name, 255 AS width, COUNT(*) FILTER (WHERE length(address) > 255) AS violations FROM src_supplier
UNION ALL SELECT 'dimsupplier' AS table_name, 'city' AS column_name, 255 AS width, COUNT(*) FILTER (WHERE length(city) > 255) AS violations FROM src_supplier
UNION ALL SELECT 'dimsupplier' AS table_name, 'region' AS column_name, 255 AS width, COUNT(*) FILTER (WHERE length(region) > 255) AS violations FROM src_supplier
UNION ALL SELECT 'dimsupplier' AS table_name, 'postalcode' AS column_name, 10 AS width, COUNT(*) FILTER (WHERE length(postalcode) > 10) AS violations FROM src_supplier
UNION ALL SELECT 'dimsupplier' AS table_name, 'country' AS column_name, 255 AS width, COUNT(*) FILTER (WHERE length(country) > 255) AS violations FROM src_supplier
UNION ALL SELECT 'dimsupplier' AS table_name, 'phone' AS column_name, 20 AS width, COUNT(*) FILTER (WHERE length(phone) > 20) AS violations FROM src_supplier
