-- Every incoming order_lines row with the sorted labels of the rules it breaks.
WITH m_order_lines AS (
  SELECT
    TRY_CAST(order_id AS INTEGER) AS order_id,
    TRY_CAST(product_id AS INTEGER) AS product_id,
    quantity
  FROM order_lines
),
m_orders AS (
  SELECT
    TRY_CAST(order_id AS INTEGER) AS order_id,
    order_date,
    eta,
    CASE WHEN (CASE WHEN regexp_full_match(total_price, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim(total_price) AS DECIMAL(19,4)) END) BETWEEN -922337203685477.5808 AND 922337203685477.5807 THEN (CASE WHEN regexp_full_match(total_price, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim(total_price) AS DECIMAL(19,4)) END) END AS total_price,
    card_number,
    use_coupon
  FROM shop_orders
),
m_products AS (
  SELECT
    TRY_CAST(product_id AS INTEGER) AS product_id,
    name,
    category
  FROM products
),
dup AS (SELECT order_id AS order_id, product_id AS product_id FROM m_order_lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1),
r AS (SELECT order_id, product_id, quantity, TRY_CAST(order_id AS INTEGER) AS conf_order_id, TRY_CAST(product_id AS INTEGER) AS conf_product_id, quantity AS conf_quantity FROM order_lines)
SELECT r.conf_order_id AS order_id, r.conf_product_id AS product_id, r.conf_quantity AS quantity,
  list_sort(list_filter([
    CASE WHEN r.order_id IS NULL THEN 'null:order_id' END,
    CASE WHEN r.order_id IS NOT NULL AND r.conf_order_id IS NULL THEN 'type:order_id' END,
    CASE WHEN r.product_id IS NULL THEN 'null:product_id' END,
    CASE WHEN r.product_id IS NOT NULL AND r.conf_product_id IS NULL THEN 'type:product_id' END,
    CASE WHEN NOT (r.conf_quantity > 0) THEN 'ck_line_quantity_positive' END,
    CASE WHEN EXISTS (SELECT 1 FROM dup k WHERE k.order_id = r.conf_order_id AND k.product_id = r.conf_product_id) THEN 'pk_order_lines' END,
    CASE WHEN r.conf_order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM m_orders p WHERE p.order_id = r.conf_order_id) THEN 'fk_line_order' END,
    CASE WHEN r.conf_product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM m_products p WHERE p.product_id = r.conf_product_id) THEN 'fk_line_product' END
  ], lambda x: x IS NOT NULL)) AS violations
FROM r
