-- Rows of interests whose (email) names no customers row.
WITH shop_interests AS (
  SELECT
    email,
    TRY_CAST(product_id AS INTEGER) AS product_id,
    size,
    color
  FROM interests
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
FROM shop_interests c
WHERE c.email IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shop_customers p WHERE lower(rtrim(p.email)) = lower(rtrim(c.email)))
