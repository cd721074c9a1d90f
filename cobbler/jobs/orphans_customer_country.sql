-- Rows of customers whose (address_country) names no countries row.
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
),
shop_countries AS (
  SELECT
    code AS country
  FROM lookup_values
  WHERE lookup = 'country'
)
SELECT c.*
FROM shop_customers c
WHERE c.address_country IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shop_countries p WHERE lower(rtrim(p.country)) = lower(rtrim(c.address_country)))
