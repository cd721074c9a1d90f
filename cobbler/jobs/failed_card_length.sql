-- Rows of credit_cards for which card_number has at most 16 bytes is false (NULL passes).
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
WHERE NOT (strlen(card_number) <= 16)
