-- Cards expired by as_of that orders still reference, with their order count and last order date.
WITH shop_credit_cards AS (
  SELECT
    card_number,
    TRY_CAST(owner_id AS INTEGER) AS owner_id,
    expiration,
    cvv,
    customer_email
  FROM credit_cards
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
),
batch AS (SELECT DISTINCT lower(rtrim(card_number)) AS card_number FROM shop_credit_cards
          WHERE NOT (CAST(expiration AS TIMESTAMP) > TIMESTAMP '2024-07-01 00:00:00')),
o AS (SELECT lower(rtrim(card_number)) AS card_number, count(*) AS n, max(order_date) AS last_order_date
      FROM shop_orders GROUP BY 1)
SELECT b.card_number, CAST(o.n AS BIGINT) AS n_orders, o.last_order_date
FROM batch b JOIN o USING (card_number)
