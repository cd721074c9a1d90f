-- Rows of products whose (category) names no categories row.
WITH shop_products AS (
  SELECT
    TRY_CAST(product_id AS INTEGER) AS product_id,
    name,
    category
  FROM products
),
shop_categories AS (
  SELECT
    code AS category
  FROM lookup_values
  WHERE lookup = 'category'
)
SELECT c.*
FROM shop_products c
WHERE c.category IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shop_categories p WHERE lower(rtrim(p.category)) = lower(rtrim(c.category)))
