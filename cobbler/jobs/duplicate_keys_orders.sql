-- Primary-key values of orders (order_id) held by two or more rows.
WITH shop_orders AS (
  SELECT
    TRY_CAST(order_id AS INTEGER) AS order_id,
    order_date,
    eta,
    CASE WHEN (CASE WHEN regexp_full_match(total_price, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim(total_price) AS DECIMAL(19,4)) END) BETWEEN -922337203685477.5808 AND 922337203685477.5807 THEN (CASE WHEN regexp_full_match(total_price, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim(total_price) AS DECIMAL(19,4)) END) END AS total_price,
    card_number,
    use_coupon
  FROM shop_orders
)
SELECT order_id AS order_id, count(*) AS n_rows
FROM shop_orders
WHERE order_id IS NOT NULL
GROUP BY 1
HAVING count(*) > 1
