-- Rows of custom_order_lines whose (order_id) names no orders row.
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
shop_orders AS (
  SELECT
    TRY_CAST(order_id AS INTEGER) AS order_id,
    order_date,
    eta,
    CASE WHEN (CASE WHEN regexp_full_match(total_price, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim(total_price) AS DECIMAL(19,4)) END) BETWEEN -922337203685477.5808 AND 922337203685477.5807 THEN (CASE WHEN regexp_full_match(total_price, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim(total_price) AS DECIMAL(19,4)) END) END AS total_price,
    card_number,
    use_coupon
  FROM shop_orders
)
SELECT c.*
FROM shop_custom_order_lines c
WHERE c.order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_id = c.order_id)
