-- Rows of credit_cards for which expiration is later than as_of is false (NULL passes).
WITH shop_credit_cards AS (
  SELECT
    card_number,
    TRY_CAST(owner_id AS INTEGER) AS owner_id,
    expiration,
    cvv,
    customer_email
  FROM credit_cards
)
SELECT *
FROM shop_credit_cards
WHERE NOT (CAST(expiration AS TIMESTAMP) > TIMESTAMP '2024-07-01 00:00:00')
