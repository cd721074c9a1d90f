-- Rows of custom_designs whose (product_id, size, color) names no versions row.
WITH shop_custom_designs AS (
  SELECT
    TRY_CAST(product_id AS INTEGER) AS product_id,
    size,
    color,
    material,
    color_sole,
    color_tongue,
    color_heel,
    personalization
  FROM custom_designs
),
shop_versions AS (
  SELECT
    TRY_CAST(product_id AS INTEGER) AS product_id,
    size,
    color,
    price
  FROM versions
)
SELECT c.*
FROM shop_custom_designs c
WHERE c.product_id IS NOT NULL AND c.size IS NOT NULL AND c.color IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shop_versions p WHERE p.product_id = c.product_id AND p.size = c.size AND lower(rtrim(p.color)) = lower(rtrim(c.color)))
