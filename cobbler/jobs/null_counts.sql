-- Per model table and required column: rows that arrived NULL there.
SELECT 'countries' AS table_name, 'country' AS column_name, CAST(count(*) FILTER (WHERE code IS NULL) AS BIGINT) AS n_rows FROM lookup_values WHERE lookup = 'country'
UNION ALL
SELECT 'currencies' AS table_name, 'currency' AS column_name, CAST(count(*) FILTER (WHERE code IS NULL) AS BIGINT) AS n_rows FROM lookup_values WHERE lookup = 'currency'
UNION ALL
SELECT 'categories' AS table_name, 'category' AS column_name, CAST(count(*) FILTER (WHERE code IS NULL) AS BIGINT) AS n_rows FROM lookup_values WHERE lookup = 'category'
UNION ALL
SELECT 'sizes' AS table_name, 'size' AS column_name, CAST(count(*) FILTER (WHERE code IS NULL) AS BIGINT) AS n_rows FROM lookup_values WHERE lookup = 'size'
UNION ALL
SELECT 'customers' AS table_name, 'email' AS column_name, CAST(count(*) FILTER (WHERE email IS NULL) AS BIGINT) AS n_rows FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'password' AS column_name, CAST(count(*) FILTER (WHERE password IS NULL) AS BIGINT) AS n_rows FROM customers
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS n_rows FROM products
UNION ALL
SELECT 'products' AS table_name, 'name' AS column_name, CAST(count(*) FILTER (WHERE name IS NULL) AS BIGINT) AS n_rows FROM products
UNION ALL
SELECT 'products' AS table_name, 'category' AS column_name, CAST(count(*) FILTER (WHERE category IS NULL) AS BIGINT) AS n_rows FROM products
UNION ALL
SELECT 'credit_cards' AS table_name, 'card_number' AS column_name, CAST(count(*) FILTER (WHERE card_number IS NULL) AS BIGINT) AS n_rows FROM credit_cards
UNION ALL
SELECT 'credit_cards' AS table_name, 'owner_id' AS column_name, CAST(count(*) FILTER (WHERE owner_id IS NULL) AS BIGINT) AS n_rows FROM credit_cards
UNION ALL
SELECT 'credit_cards' AS table_name, 'expiration' AS column_name, CAST(count(*) FILTER (WHERE expiration IS NULL) AS BIGINT) AS n_rows FROM credit_cards
UNION ALL
SELECT 'credit_cards' AS table_name, 'cvv' AS column_name, CAST(count(*) FILTER (WHERE cvv IS NULL) AS BIGINT) AS n_rows FROM credit_cards
UNION ALL
SELECT 'credit_cards' AS table_name, 'customer_email' AS column_name, CAST(count(*) FILTER (WHERE customer_email IS NULL) AS BIGINT) AS n_rows FROM credit_cards
UNION ALL
SELECT 'versions' AS table_name, 'product_id' AS column_name, CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS n_rows FROM versions
UNION ALL
SELECT 'versions' AS table_name, 'size' AS column_name, CAST(count(*) FILTER (WHERE size IS NULL) AS BIGINT) AS n_rows FROM versions
UNION ALL
SELECT 'versions' AS table_name, 'color' AS column_name, CAST(count(*) FILTER (WHERE color IS NULL) AS BIGINT) AS n_rows FROM versions
UNION ALL
SELECT 'orders' AS table_name, 'order_id' AS column_name, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS n_rows FROM shop_orders
UNION ALL
SELECT 'orders' AS table_name, 'order_date' AS column_name, CAST(count(*) FILTER (WHERE order_date IS NULL) AS BIGINT) AS n_rows FROM shop_orders
UNION ALL
SELECT 'orders' AS table_name, 'eta' AS column_name, CAST(count(*) FILTER (WHERE eta IS NULL) AS BIGINT) AS n_rows FROM shop_orders
UNION ALL
SELECT 'orders' AS table_name, 'total_price' AS column_name, CAST(count(*) FILTER (WHERE total_price IS NULL) AS BIGINT) AS n_rows FROM shop_orders
UNION ALL
SELECT 'orders' AS table_name, 'card_number' AS column_name, CAST(count(*) FILTER (WHERE card_number IS NULL) AS BIGINT) AS n_rows FROM shop_orders
UNION ALL
SELECT 'custom_designs' AS table_name, 'product_id' AS column_name, CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS n_rows FROM custom_designs
UNION ALL
SELECT 'custom_designs' AS table_name, 'size' AS column_name, CAST(count(*) FILTER (WHERE size IS NULL) AS BIGINT) AS n_rows FROM custom_designs
UNION ALL
SELECT 'custom_designs' AS table_name, 'color' AS column_name, CAST(count(*) FILTER (WHERE color IS NULL) AS BIGINT) AS n_rows FROM custom_designs
UNION ALL
SELECT 'custom_designs' AS table_name, 'material' AS column_name, CAST(count(*) FILTER (WHERE material IS NULL) AS BIGINT) AS n_rows FROM custom_designs
UNION ALL
SELECT 'custom_designs' AS table_name, 'color_sole' AS column_name, CAST(count(*) FILTER (WHERE color_sole IS NULL) AS BIGINT) AS n_rows FROM custom_designs
UNION ALL
SELECT 'custom_designs' AS table_name, 'color_tongue' AS column_name, CAST(count(*) FILTER (WHERE color_tongue IS NULL) AS BIGINT) AS n_rows FROM custom_designs
UNION ALL
SELECT 'custom_designs' AS table_name, 'color_heel' AS column_name, CAST(count(*) FILTER (WHERE color_heel IS NULL) AS BIGINT) AS n_rows FROM custom_designs
UNION ALL
SELECT 'interests' AS table_name, 'email' AS column_name, CAST(count(*) FILTER (WHERE email IS NULL) AS BIGINT) AS n_rows FROM interests
UNION ALL
SELECT 'interests' AS table_name, 'product_id' AS column_name, CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS n_rows FROM interests
UNION ALL
SELECT 'interests' AS table_name, 'size' AS column_name, CAST(count(*) FILTER (WHERE size IS NULL) AS BIGINT) AS n_rows FROM interests
UNION ALL
SELECT 'interests' AS table_name, 'color' AS column_name, CAST(count(*) FILTER (WHERE color IS NULL) AS BIGINT) AS n_rows FROM interests
UNION ALL
SELECT 'order_lines' AS table_name, 'order_id' AS column_name, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS n_rows FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'product_id' AS column_name, CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS n_rows FROM order_lines
UNION ALL
SELECT 'custom_order_lines' AS table_name, 'product_id' AS column_name, CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS n_rows FROM custom_order_lines
UNION ALL
SELECT 'custom_order_lines' AS table_name, 'size' AS column_name, CAST(count(*) FILTER (WHERE size IS NULL) AS BIGINT) AS n_rows FROM custom_order_lines
UNION ALL
SELECT 'custom_order_lines' AS table_name, 'color' AS column_name, CAST(count(*) FILTER (WHERE color IS NULL) AS BIGINT) AS n_rows FROM custom_order_lines
UNION ALL
SELECT 'custom_order_lines' AS table_name, 'order_id' AS column_name, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS n_rows FROM custom_order_lines
UNION ALL
SELECT 'custom_order_lines' AS table_name, 'color_sole' AS column_name, CAST(count(*) FILTER (WHERE color_sole IS NULL) AS BIGINT) AS n_rows FROM custom_order_lines
UNION ALL
SELECT 'custom_order_lines' AS table_name, 'color_tongue' AS column_name, CAST(count(*) FILTER (WHERE color_tongue IS NULL) AS BIGINT) AS n_rows FROM custom_order_lines
UNION ALL
SELECT 'custom_order_lines' AS table_name, 'color_heel' AS column_name, CAST(count(*) FILTER (WHERE color_heel IS NULL) AS BIGINT) AS n_rows FROM custom_order_lines
