-- Rows of credit_cards whose (customer_email) names no customers row.
WITH shop_credit_cards AS (
  SELECT
    card_number,
    TRY_CAST(owner_id AS INTEGER) AS owner_id,
    expiration,
    cvv,
    customer_email
  FROM credit_cards
),
shop_customers AS (
  SELECT
    email,
    password,
    CASE WHEN regexp_full_match(birthdate, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *') AND substr(trim(birthdate), 1, 4) <> '0000' THEN TRY_CAST(trim(birthdate) AS DATE) END AS birthdate,
    address_country,
    address_city,
    address_postal_code,
    currency,
    coupon
  FROM customers
)
SELECT c.*
FROM shop_credit_cards c
WHERE c.customer_email IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shop_customers p WHERE lower(rtrim(p.email)) = lower(rtrim(c.customer_email)))
