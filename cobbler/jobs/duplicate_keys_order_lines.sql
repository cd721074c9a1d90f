-- Primary-key values of order_lines (order_id, product_id) held by two or more rows.
WITH shop_order_lines AS (
  SELECT
    TRY_CAST(order_id AS INTEGER) AS order_id,
    TRY_CAST(product_id AS INTEGER) AS product_id,
    quantity
  FROM order_lines
)
SELECT order_id AS order_id, product_id AS product_id, count(*) AS n_rows
FROM shop_order_lines
WHERE order_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY 1, 2
HAVING count(*) > 1
