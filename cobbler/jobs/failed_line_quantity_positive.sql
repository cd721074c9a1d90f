-- Rows of order_lines for which quantity is above zero is false (NULL passes).
WITH shop_order_lines AS (
  SELECT
    TRY_CAST(order_id AS INTEGER) AS order_id,
    TRY_CAST(product_id AS INTEGER) AS product_id,
    quantity
  FROM order_lines
)
SELECT *
FROM shop_order_lines
WHERE NOT (quantity > 0)
