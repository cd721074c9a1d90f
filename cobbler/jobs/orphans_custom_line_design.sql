-- Rows of custom_order_lines whose (product_id, size, color, color_sole, color_tongue, color_heel) names no custom_designs row.
WITH shop_custom_order_lines AS (
  SELECT
    TRY_CAST(product_id AS INTEGER) AS product_id,
    size,
    color,
    TRY_CAST(order_id AS INTEGER) AS order_id,
    color_sole,
    color_tongue,
    color_heel,
    quantity
  FROM custom_order_lines
),
shop_custom_designs AS (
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
)
SELECT c.*
FROM shop_custom_order_lines c
WHERE c.product_id IS NOT NULL AND c.size IS NOT NULL AND c.color IS NOT NULL AND c.color_sole IS NOT NULL AND c.color_tongue IS NOT NULL AND c.color_heel IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shop_custom_designs p WHERE p.product_id = c.product_id AND p.size = c.size AND lower(rtrim(p.color)) = lower(rtrim(c.color)) AND lower(rtrim(p.color_sole)) = lower(rtrim(c.color_sole)) AND lower(rtrim(p.color_tongue)) = lower(rtrim(c.color_tongue)) AND lower(rtrim(p.color_heel)) = lower(rtrim(c.color_heel)))
