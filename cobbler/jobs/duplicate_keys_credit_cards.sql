-- Primary-key values of credit_cards (card_number) held by two or more rows.
WITH shop_credit_cards AS (
  SELECT
    card_number,
    TRY_CAST(owner_id AS INTEGER) AS owner_id,
    expiration,
    cvv,
    customer_email
  FROM credit_cards
)
SELECT lower(rtrim(card_number)) AS card_number, count(*) AS n_rows
FROM shop_credit_cards
WHERE card_number IS NOT NULL
GROUP BY 1
HAVING count(*) > 1
