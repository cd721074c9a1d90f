-- Rows of versions whose (product_id) names no products row.
WITH shop_versions AS (
  SELECT
    TRY_CAST(product_id AS INTEGER) AS product_id,
    size,
    color,
    price
  FROM versions
),
shop_products AS (
  SELECT
    TRY_CAST(product_id AS INTEGER) AS product_id,
    name,
    category
  FROM products
)
SELECT c.*
FROM shop_versions c
WHERE c.product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.product_id = c.product_id)
