-- Rows of customers for which birthdate is earlier than as_of is false (NULL passes).
WITH shop_customers AS (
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
SELECT *
FROM shop_customers
WHERE NOT (CAST(birthdate AS TIMESTAMP) < TIMESTAMP '2024-07-01 00:00:00')
