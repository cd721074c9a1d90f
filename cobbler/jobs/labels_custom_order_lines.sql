-- Every incoming custom_order_lines row with the sorted labels of the rules it breaks.
WITH m_custom_order_lines AS (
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
m_custom_designs AS (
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
dup AS (SELECT product_id AS product_id, size AS size, lower(rtrim(color)) AS color, order_id AS order_id, lower(rtrim(color_sole)) AS color_sole, lower(rtrim(color_tongue)) AS color_tongue, lower(rtrim(color_heel)) AS color_heel FROM m_custom_order_lines WHERE product_id IS NOT NULL AND size IS NOT NULL AND color IS NOT NULL AND order_id IS NOT NULL AND color_sole IS NOT NULL AND color_tongue IS NOT NULL AND color_heel IS NOT NULL GROUP BY ALL HAVING count(*) > 1),
r AS (SELECT color, color_heel, color_sole, color_tongue, order_id, product_id, quantity, size, TRY_CAST(product_id AS INTEGER) AS conf_product_id, size AS conf_size, color AS conf_color, TRY_CAST(order_id AS INTEGER) AS conf_order_id, color_sole AS conf_color_sole, color_tongue AS conf_color_tongue, color_heel AS conf_color_heel, quantity AS conf_quantity FROM custom_order_lines)
SELECT r.conf_product_id AS product_id, r.conf_size AS size, r.conf_color AS color, r.conf_order_id AS order_id, r.conf_color_sole AS color_sole, r.conf_color_tongue AS color_tongue, r.conf_color_heel AS color_heel, r.conf_quantity AS quantity,
  list_sort(list_filter([
    CASE WHEN r.product_id IS NULL THEN 'null:product_id' END,
    CASE WHEN r.product_id IS NOT NULL AND r.conf_product_id IS NULL THEN 'type:product_id' END,
    CASE WHEN r.size IS NULL THEN 'null:size' END,
    CASE WHEN r.color IS NULL THEN 'null:color' END,
    CASE WHEN strlen(rtrim(r.color)) > 20 THEN 'length:color' END,
    CASE WHEN r.order_id IS NULL THEN 'null:order_id' END,
    CASE WHEN r.order_id IS NOT NULL AND r.conf_order_id IS NULL THEN 'type:order_id' END,
    CASE WHEN r.color_sole IS NULL THEN 'null:color_sole' END,
    CASE WHEN strlen(rtrim(r.color_sole)) > 20 THEN 'length:color_sole' END,
    CASE WHEN r.color_tongue IS NULL THEN 'null:color_tongue' END,
    CASE WHEN strlen(rtrim(r.color_tongue)) > 20 THEN 'length:color_tongue' END,
    CASE WHEN r.color_heel IS NULL THEN 'null:color_heel' END,
    CASE WHEN strlen(rtrim(r.color_heel)) > 20 THEN 'length:color_heel' END,
    CASE WHEN EXISTS (SELECT 1 FROM dup k WHERE k.product_id = r.conf_product_id AND k.size = r.conf_size AND k.color = lower(rtrim(r.conf_color)) AND k.order_id = r.conf_order_id AND k.color_sole = lower(rtrim(r.conf_color_sole)) AND k.color_tongue = lower(rtrim(r.conf_color_tongue)) AND k.color_heel = lower(rtrim(r.conf_color_heel))) THEN 'pk_custom_order_lines' END,
    CASE WHEN r.conf_product_id IS NOT NULL AND r.conf_size IS NOT NULL AND r.conf_color IS NOT NULL AND r.conf_color_sole IS NOT NULL AND r.conf_color_tongue IS NOT NULL AND r.conf_color_heel IS NOT NULL AND NOT EXISTS (SELECT 1 FROM m_custom_designs p WHERE p.product_id = r.conf_product_id AND p.size = r.conf_size AND lower(rtrim(p.color)) = lower(rtrim(r.conf_color)) AND lower(rtrim(p.color_sole)) = lower(rtrim(r.conf_color_sole)) AND lower(rtrim(p.color_tongue)) = lower(rtrim(r.conf_color_tongue)) AND lower(rtrim(p.color_heel)) = lower(rtrim(r.conf_color_heel))) THEN 'fk_custom_line_design' END,
    CASE WHEN r.conf_order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM m_orders p WHERE p.order_id = r.conf_order_id) THEN 'fk_custom_line_order' END
  ], lambda x: x IS NOT NULL)) AS violations
FROM r
