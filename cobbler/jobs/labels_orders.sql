-- Every incoming orders row with the sorted labels of the rules it breaks.
WITH m_orders AS (
  SELECT
    TRY_CAST(order_id AS INTEGER) AS order_id,
    order_date,
    eta,
    CASE WHEN (CASE WHEN regexp_full_match(total_price, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim(total_price) AS DECIMAL(19,4)) END) BETWEEN -922337203685477.5808 AND 922337203685477.5807 THEN (CASE WHEN regexp_full_match(total_price, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim(total_price) AS DECIMAL(19,4)) END) END AS total_price,
    card_number,
    use_coupon
  FROM shop_orders
),
m_credit_cards AS (
  SELECT
    card_number,
    TRY_CAST(owner_id AS INTEGER) AS owner_id,
    expiration,
    cvv,
    customer_email
  FROM credit_cards
),
dup AS (SELECT order_id AS order_id FROM m_orders WHERE order_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1),
r AS (SELECT card_number, eta, order_date, order_id, total_price, use_coupon, TRY_CAST(order_id AS INTEGER) AS conf_order_id, order_date AS conf_order_date, eta AS conf_eta, CASE WHEN (CASE WHEN regexp_full_match(total_price, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim(total_price) AS DECIMAL(19,4)) END) BETWEEN -922337203685477.5808 AND 922337203685477.5807 THEN (CASE WHEN regexp_full_match(total_price, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim(total_price) AS DECIMAL(19,4)) END) END AS conf_total_price, card_number AS conf_card_number, use_coupon AS conf_use_coupon FROM shop_orders)
SELECT r.conf_order_id AS order_id, r.conf_order_date AS order_date, r.conf_eta AS eta, r.conf_total_price AS total_price, r.conf_card_number AS card_number, r.conf_use_coupon AS use_coupon,
  list_sort(list_filter([
    CASE WHEN r.order_id IS NULL THEN 'null:order_id' END,
    CASE WHEN r.order_id IS NOT NULL AND r.conf_order_id IS NULL THEN 'type:order_id' END,
    CASE WHEN r.order_date IS NULL THEN 'null:order_date' END,
    CASE WHEN r.eta IS NULL THEN 'null:eta' END,
    CASE WHEN r.total_price IS NULL THEN 'null:total_price' END,
    CASE WHEN r.total_price IS NOT NULL AND r.conf_total_price IS NULL THEN 'type:total_price' END,
    CASE WHEN r.card_number IS NULL THEN 'null:card_number' END,
    CASE WHEN strlen(rtrim(r.card_number)) > 20 THEN 'length:card_number' END,
    CASE WHEN NOT (r.conf_total_price > 0) THEN 'ck_order_total_positive' END,
    CASE WHEN EXISTS (SELECT 1 FROM dup k WHERE k.order_id = r.conf_order_id) THEN 'pk_orders' END,
    CASE WHEN r.conf_card_number IS NOT NULL AND NOT EXISTS (SELECT 1 FROM m_credit_cards p WHERE lower(rtrim(p.card_number)) = lower(rtrim(r.conf_card_number))) THEN 'fk_order_card' END
  ], lambda x: x IS NOT NULL)) AS violations
FROM r
