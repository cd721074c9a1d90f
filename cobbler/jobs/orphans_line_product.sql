-- Rows of order_lines whose (product_id) names no products row.
WITH shop_order_lines AS (
  SELECT
    TRY_CAST(order_id AS INTEGER) AS order_id,
    TRY_CAST(product_id AS INTEGER) AS product_id,
    quantity
  FROM order_lines
),
shop_products AS (
  SELECT
    TRY_CAST(product_id AS INTEGER) AS product_id,
    name,
    category
  FROM products
)
SELECT c.*
FROM shop_order_lines c
WHERE c.product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.product_id = c.product_id)
