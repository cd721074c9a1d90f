-- Orders dated before 2024 that standard or custom lines still reference.
WITH shop_orders AS (
  SELECT
    TRY_CAST(order_id AS INTEGER) AS order_id,
    order_date,
    eta,
    CASE WHEN (CASE WHEN regexp_full_match(total_price, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim(total_price) AS DECIMAL(19,4)) END) BETWEEN -922337203685477.5808 AND 922337203685477.5807 THEN (CASE WHEN regexp_full_match(total_price, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim(total_price) AS DECIMAL(19,4)) END) END AS total_price,
    card_number,
    use_coupon
  FROM shop_orders
),
shop_order_lines AS (
  SELECT
    TRY_CAST(order_id AS INTEGER) AS order_id,
    TRY_CAST(product_id AS INTEGER) AS product_id,
    quantity
  FROM order_lines
),
shop_custom_order_lines AS (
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
batch AS (SELECT DISTINCT order_id FROM shop_orders WHERE order_date < DATE '2024-01-01' AND order_id IS NOT NULL),
l AS (SELECT order_id, count(*) AS n FROM shop_order_lines WHERE order_id IS NOT NULL GROUP BY 1),
cl AS (SELECT order_id, count(*) AS n FROM shop_custom_order_lines WHERE order_id IS NOT NULL GROUP BY 1)
SELECT b.order_id, CAST(coalesce(l.n, 0) AS BIGINT) AS n_lines, CAST(coalesce(cl.n, 0) AS BIGINT) AS n_custom_lines
FROM batch b LEFT JOIN l USING (order_id) LEFT JOIN cl USING (order_id)
WHERE coalesce(l.n, 0) + coalesce(cl.n, 0) > 0
